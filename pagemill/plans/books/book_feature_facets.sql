-- Books and prices per property value.
WITH books AS (
    SELECT
        arg_max(price, item_seq) FILTER (price IS NOT NULL) AS price,
        arg_max(features_books, item_seq) FILTER (features_books IS NOT NULL) AS properties
    FROM book_items
    WHERE url <> ''
    GROUP BY url
),
pairs AS (
    SELECT price, unnest(map_keys(properties)) AS feature, unnest(map_values(properties)) AS value
    FROM books
)
SELECT
    feature, value, count(*) AS books, count(price) AS priced,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM pairs
WHERE value IS NOT NULL
GROUP BY feature, value
