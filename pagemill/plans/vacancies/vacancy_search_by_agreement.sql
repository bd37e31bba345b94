-- The stored rows that state no pay.
SELECT
    record_id,
    vacancy_name, company_name, vacancy_link, salary_min, salary_max, salary_currency,
    by_agreement, site
FROM stored_vacancies
WHERE by_agreement
