-- How often each revisited URL differed from the capture before.
WITH good AS (
    SELECT *, CASE kind WHEN 'image' THEN content ELSE encode(body) END AS payload
    FROM responses
    WHERE (CASE kind WHEN 'image' THEN content IS NOT NULL ELSE body IS NOT NULL END)
        AND (status = 200 OR status BETWEEN 200 AND 399 AND kind IN (
            'jobs_a_list', 'jobs_a_detail', 'jobs_b_list', 'book_list', 'book_detail', 'wall',
            'news_a_front', 'news_a_article', 'news_b_front', 'news_b_article', 'news_c_front'))
),
compared AS (
    SELECT
        *,
        payload <> lag(payload) OVER (PARTITION BY url, kind ORDER BY fetched_at, seq) AS changed
    FROM good
)
SELECT
    url,
    kind,
    count(*) AS captures,
    count(*) FILTER (changed) AS changes,
    count(*) FILTER (changed) / (count(*) - 1) AS change_rate,
    max(fetched_at) FILTER (changed) AS last_change_at
FROM compared
GROUP BY url, kind
HAVING count(*) > 1
