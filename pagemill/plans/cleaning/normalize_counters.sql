-- Each counter as an integer, with K and M multiplied out.
WITH texts AS (
    SELECT
        field_id,
        field_name,
        list_filter(fragments, lambda f: regexp_matches(f, '[^\t-\r\x{85}\p{Z}]'))[1] AS shown,
        regexp_extract(
            regexp_replace(shown, '[\t-\r\x{85}\p{Z}]', '', 'g'),
            '^([0-9]+)(?:[.,]([0-9]+))?([KM]?)', ['whole', 'fraction', 'unit']) AS parts
    FROM scraped_fields
    WHERE field_name IN ('likes', 'share', 'views')
),
amounts AS (
    SELECT
        *,
        TRY_CAST(parts.whole || '.' || left(parts.fraction || '0', 6) AS DECIMAL(28, 6))
            * CASE parts.unit WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END AS amount
    FROM texts
)
SELECT field_id, field_name, coalesce(TRY_CAST(floor(amount) AS BIGINT), 0) AS value FROM amounts
