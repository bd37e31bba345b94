-- Each book's gallery, or its cover if the gallery has no value.
WITH lists AS (
    SELECT
        item_id,
        flatten(list(kept ORDER BY field_id) FILTER (field_name = 'gallery')) AS gallery,
        flatten(list(kept ORDER BY field_id) FILTER (field_name = 'cover')) AS cover
    FROM (SELECT *, list_filter(fragments, lambda f: f <> '') AS kept FROM scraped_fields)
    WHERE entity = 'book'
    GROUP BY item_id
),
chosen AS (
    SELECT
        item_id,
        CASE WHEN len(gallery) > 0 THEN 'gallery' WHEN len(cover) > 0 THEN 'cover' END AS source,
        CASE WHEN len(gallery) > 0 THEN gallery ELSE cover END AS urls
    FROM lists
)
SELECT
    item_id, source, urls[1] AS first_image,
    CAST(coalesce(len(list_distinct(urls)), 0) AS INT) AS images
FROM chosen
