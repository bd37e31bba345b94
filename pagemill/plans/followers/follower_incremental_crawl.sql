-- Each run crawls all that was fetched before its end; an edge is compared with its last crawl.
WITH RECURSIVE runs (run, ends_at) AS (
    VALUES (1, TIMESTAMPTZ '2024-04-11 00:00:00+00'), (2, TIMESTAMPTZ '2024-04-21 00:00:00+00'),
           (3, TIMESTAMPTZ 'infinity')
), pages AS (
    SELECT run, url, seq, CASE WHEN json_valid(body) THEN body::JSON END AS page
    FROM responses JOIN runs ON epoch_us(fetched_at) < coalesce(epoch_us(ends_at), 9e18)
    WHERE kind = 'followers' AND status = 200 AND body IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY run, url)
), accepted AS (
    SELECT run, url, seq, page -> '$.data.items[*]' AS items,
           TRY_CAST(page ->> '$.data.lastId' AS BIGINT) AS last_id,
           page ->> '$.data.lastSortingValue' AS last_value
    FROM pages
    WHERE (page -> '$.rc')::VARCHAR IN ('200', '200.0')
), lists AS (
    SELECT user_id, min(user_name) AS user_name, unnest(['subscriber', 'subscription']) AS subs_type
    FROM tracked_users
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), walked AS (
    SELECT unnest([1, 2, 3]) AS run, user_id, user_name, subs_type,
           'https://blogs.example/subsite/' || subs_type || 's/' || user_id AS first_url,
           first_url AS url
    FROM lists
    UNION
    SELECT run, user_id, user_name, subs_type, first_url,
           first_url || '?lastId=' || last_id || '&lastSortingValue=' || last_value || '&mode=raw'
    FROM walked JOIN accepted USING (run, url)
    WHERE last_id > 0 AND last_value NOT IN ('', '0')
), listed AS (
    SELECT run, user_id, user_name, subs_type, seq,
           unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM walked JOIN accepted USING (run, url)
), edges AS (
    SELECT run, user_id, subs_type, TRY_CAST(item ->> 'id' AS BIGINT) AS peer_id, user_name,
           arg_max([item ->> 'label', item ->> 'url', item ->> 'image'], (seq, pos)) AS peer
    FROM listed
    WHERE peer_id IS NOT NULL
    GROUP BY ALL
)
SELECT run, user_id, subs_type, peer_id,
       CASE WHEN lag(run) OVER earlier IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       user_name, peer[1] AS peer_name, peer[2] AS peer_url, peer[3] AS image_url
FROM edges
WINDOW earlier AS (PARTITION BY user_id, subs_type, peer_id ORDER BY run)
QUALIFY peer IS DISTINCT FROM lag(peer) OVER earlier
