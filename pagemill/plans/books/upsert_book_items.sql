-- One row per book, each field from the newest item that supplied it.
WITH books AS (
    SELECT
        url,
        arg_max(title, item_seq) FILTER (title IS NOT NULL) AS title,
        arg_max(price, item_seq) FILTER (price IS NOT NULL) AS price,
        arg_max(img_urls, item_seq) FILTER (img_urls IS NOT NULL) AS urls,
        arg_max(features_books, item_seq) FILTER (features_books IS NOT NULL) AS properties,
        max(item_seq) AS last_item_seq
    FROM book_items
    WHERE url <> ''
    GROUP BY url
),
listed AS (
    SELECT
        *,
        list_transform(list_sort(map_entries(properties)), lambda e: e.key || '=' || e.value)
            AS pairs
    FROM books
)
SELECT
    url,
    title,
    price,
    CASE WHEN urls IS NOT NULL THEN coalesce(array_to_string(urls, chr(10)), '') END AS img_urls,
    CASE WHEN pairs IS NOT NULL THEN coalesce(array_to_string(pairs, chr(10)), '') END AS features,
    last_item_seq
FROM listed
