-- Pictures that are the current image of several URLs.
WITH images AS (
    SELECT url, arg_max(content, seq) AS picture
    FROM responses
    WHERE kind = 'image' AND status = 200 AND content IS NOT NULL
    GROUP BY url
)
SELECT
    sha256(picture) AS sha256,
    octet_length(picture) AS size_bytes,
    count(*) AS urls,
    min(url) AS first_url,
    octet_length(picture) * (count(*) - 1) AS wasted_bytes
FROM images
GROUP BY picture
HAVING count(*) > 1
