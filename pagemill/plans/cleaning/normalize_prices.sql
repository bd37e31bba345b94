-- The whole units of each first price.
WITH texts AS (
    SELECT
        field_id,
        list_filter(fragments, lambda f: regexp_matches(f, '[^\t-\r\x{85}\p{Z}]'))[1] AS shown,
        regexp_replace(shown, '[\t-\r\x{85}\p{Z}]', '', 'g') AS compact
    FROM scraped_fields
    WHERE field_name = 'price'
)
SELECT field_id, TRY_CAST(regexp_extract(compact, '[0-9]+') AS BIGINT) AS price FROM texts
