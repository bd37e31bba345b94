WITH described AS (
    SELECT seq, kind, status, make_timestamp(epoch_us(fetched_at))::DATE AS day,
           CASE WHEN kind = 'image' THEN octet_length(content) ELSE strlen(body) END AS payload_bytes,
           kind IN ('followers', 'repos', 'geocode', 'weather') AS is_json,
           kind IN (
               'jobs_a_list', 'jobs_a_detail', 'jobs_b_list', 'book_list', 'book_detail',
               'news_a_front', 'news_a_article', 'news_b_front', 'news_b_article', 'news_c_front',
               'wall'
           ) AS is_html,
           -- DuckDB also takes NaN, Infinity and trailing commas for JSON.
           CASE WHEN json_valid(body) AND NOT regexp_matches(
               regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
           ) THEN body::JSON END AS answer
    FROM responses
)
SELECT seq, kind, day, payload_bytes,
       CASE
           WHEN NOT (is_json OR is_html OR kind = 'image') THEN 'unknown_kind'
           WHEN status IS NULL THEN 'no_status'
           WHEN status NOT BETWEEN 200 AND IF(is_html, 399, 200) THEN 'bad_status'
           WHEN payload_bytes IS NULL THEN 'no_payload'
           WHEN is_json AND coalesce(json_type(answer), '') NOT IN ('OBJECT', 'ARRAY') THEN 'bad_json'
           WHEN kind = 'followers' AND coalesce((answer -> '$.rc')::VARCHAR, '') NOT IN ('200', '200.0')
               THEN 'bad_envelope'
           ELSE 'ok'
       END AS verdict
FROM described
