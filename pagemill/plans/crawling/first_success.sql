-- Each URL's first answer with status 200.
WITH marked AS (
    SELECT *, min(seq) FILTER (status = 200) OVER (PARTITION BY url) AS first_ok FROM responses
)
SELECT
    url,
    count(*) AS attempts,
    count(*) FILTER (first_ok IS NULL OR seq < first_ok) AS failed_before,
    min(first_ok) AS success_seq,
    min(fetched_at) FILTER (seq = first_ok) AS fetched_at,
    min(coalesce(final_url, url)) FILTER (seq = first_ok) AS address
FROM marked
GROUP BY url
