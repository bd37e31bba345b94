-- The stored rows whose lower pay bound reaches each threshold.
WITH hits AS (
    SELECT 0 AS threshold, * FROM stored_vacancies WHERE salary_min >= 0
    UNION ALL
    SELECT 200000, * FROM stored_vacancies WHERE salary_min >= 200000
)
SELECT
    CAST(threshold AS BIGINT) AS threshold, record_id,
    vacancy_name, company_name, vacancy_link, salary_min, salary_max, salary_currency,
    by_agreement, site
FROM hits
