-- One row per link, with the last known value of each field.
SELECT
    arg_max(vacancy_name, record_id) FILTER (vacancy_name IS NOT NULL) AS vacancy_name,
    arg_max(company_name, record_id) FILTER (company_name IS NOT NULL) AS company_name,
    vacancy_link,
    arg_max(salary_min, record_id) FILTER (salary_min IS NOT NULL) AS salary_min,
    arg_max(salary_max, record_id) FILTER (salary_max IS NOT NULL) AS salary_max,
    arg_max(salary_currency, record_id) FILTER (salary_currency IS NOT NULL) AS salary_currency,
    arg_max(by_agreement, record_id) FILTER (by_agreement IS NOT NULL) AS by_agreement,
    arg_max(site, record_id) FILTER (site IS NOT NULL) AS site,
    count(*) AS copies,
    min(stored_at) AS first_stored_at,
    max(stored_at) AS last_stored_at
FROM stored_vacancies
WHERE vacancy_link IS NOT NULL
GROUP BY vacancy_link
