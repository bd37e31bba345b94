-- The pictures that books name but that never loaded.
WITH wanted AS (
    SELECT url AS book, unnest(img_urls) AS picture FROM book_items WHERE url <> ''
)
SELECT
    picture AS url,
    count(DISTINCT book) AS books,
    (SELECT count(*) FROM responses r WHERE r.kind = 'image' AND r.url = picture) AS attempts
FROM wanted
WHERE picture IS NOT NULL AND picture NOT IN (
    SELECT url FROM responses WHERE kind = 'image' AND status = 200 AND content IS NOT NULL)
GROUP BY picture
