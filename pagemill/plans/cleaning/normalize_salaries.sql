-- Bounds, currency and the no-pay flag of each pay text.
WITH texts AS (
    SELECT
        field_id,
        coalesce(array_to_string(fragments, ''), '') AS whole,
        regexp_replace(whole, '[\t-\r\x{85}\p{Z}]', '', 'g') AS pay
    FROM scraped_fields
    WHERE field_name = 'salary'
)
SELECT
    field_id,
    coalesce(TRY_CAST(regexp_extract(pay, '^(?:от|От)?([0-9]+)', 1) AS BIGINT), 0) AS salary_min,
    coalesce(TRY_CAST(regexp_extract(pay, '(?:до|До|[0-9][–—-])([0-9]+)', 1) AS BIGINT), 0)
        AS salary_max,
    replace(regexp_extract(pay, '[0-9](бел\.?руб|руб|тенге|грн|сум|[A-Z]{3}|[₽$€])', 1), '.', '')
        AS salary_currency,
    NOT regexp_matches(pay, '[0-9]') AS by_agreement
FROM texts
