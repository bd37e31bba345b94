-- Each wall's fifth good snapshot, or its last if it has fewer.
SELECT url, seq, fetched_at
FROM responses
WHERE kind = 'wall' AND status BETWEEN 200 AND 399 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq)
    = least(5, count(*) OVER (PARTITION BY url))
