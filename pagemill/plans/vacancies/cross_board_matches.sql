-- Names that one company posts on both boards.
WITH standing AS (
    SELECT * FROM stored_vacancies
    WHERE vacancy_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vacancy_link ORDER BY record_id DESC) = 1
),
keyed AS (
    SELECT
        regexp_replace(lower(vacancy_name), '[^\p{L}0-9]', '', 'g') AS name_key,
        regexp_replace(lower(company_name), '[^\p{L}0-9]', '', 'g') AS company_key,
        site = 'https://jobs-a.example' AS on_a,
        site = 'www.jobs-b.example' AS on_b,
        CASE WHEN salary_currency = 'руб' AND salary_min > 0 THEN salary_min END AS pay
    FROM standing
)
SELECT
    name_key,
    company_key,
    count(*) FILTER (on_a) AS links_a,
    count(*) FILTER (on_b) AS links_b,
    max(pay) FILTER (on_a) AS best_a,
    max(pay) FILTER (on_b) AS best_b
FROM keyed
WHERE name_key <> '' AND company_key <> ''
GROUP BY name_key, company_key
HAVING links_a > 0 AND links_b > 0
