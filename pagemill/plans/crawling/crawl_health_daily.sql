-- Outcomes and broken delays per host and UTC day.
WITH attempts AS (
    SELECT
        *,
        lower(regexp_extract(
            url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)', 1))
            AS host,
        CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS day,
        (CASE kind WHEN 'image' THEN content IS NOT NULL ELSE body IS NOT NULL END)
        AND (status = 200 OR status BETWEEN 200 AND 399 AND kind IN (
            'jobs_a_list', 'jobs_a_detail', 'jobs_b_list', 'book_list', 'book_detail', 'wall',
            'news_a_front', 'news_a_article', 'news_b_front', 'news_b_article', 'news_c_front'))
            AS is_good
    FROM responses
),
spaced AS (
    SELECT
        *,
        epoch_us(fetched_at)
            - lag(epoch_us(fetched_at)) OVER (PARTITION BY host ORDER BY fetched_at, seq) AS gap
    FROM attempts
)
SELECT
    host,
    day,
    count(*) AS attempts,
    count(DISTINCT url) AS urls,
    count(*) FILTER (is_good) AS good,
    count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (gap < 5000000) AS too_soon
FROM spaced
GROUP BY host, day
