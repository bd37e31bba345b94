-- The items whose price differs from the book's price before.
WITH priced AS (
    SELECT DISTINCT item_seq, url, scraped_at, price
    FROM book_items
    WHERE url <> '' AND price IS NOT NULL
)
SELECT
    item_seq,
    url,
    scraped_at,
    lag(price) OVER book AS old_price,
    price AS new_price,
    price < min(price) OVER (book ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS new_low
FROM priced
WINDOW book AS (PARTITION BY url ORDER BY scraped_at, item_seq)
QUALIFY price <> old_price
