-- Each employer's standing vacancies and rouble offers.
WITH standing AS (
    SELECT * FROM stored_vacancies
    WHERE vacancy_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vacancy_link ORDER BY record_id DESC) = 1
),
offers AS (
    SELECT
        regexp_replace(company_name, '[\x{A0}\x{202F}]', ' ', 'g') AS spaced,
        regexp_replace(spaced, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS company,
        by_agreement,
        CASE WHEN salary_currency = 'руб' AND salary_min > 0 THEN salary_min END AS pay
    FROM standing
)
SELECT
    company,
    count(*) AS vacancies,
    count(*) FILTER (by_agreement) AS without_pay,
    count(pay) AS rouble_offers,
    min(pay) AS lowest,
    median(CAST(pay AS DOUBLE)) AS median,
    max(pay) AS highest
FROM offers
WHERE company <> ''
GROUP BY company
