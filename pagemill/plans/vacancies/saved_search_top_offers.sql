-- The five best rouble offers whose name contains each saved search's keyword.
WITH standing AS (
    SELECT * FROM stored_vacancies
    WHERE vacancy_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vacancy_link ORDER BY record_id DESC) = 1
)
SELECT
    search_id,
    CAST(row_number() OVER (search ORDER BY salary_min DESC, vacancy_link) AS INT) AS place,
    vacancy_link,
    salary_min,
    count(*) OVER search AS matches
FROM searches
JOIN standing ON contains(lower(vacancy_name), lower(coalesce(keyword, '')))
WHERE searches.site IN ('jobs_a', 'jobs_b') AND salary_currency = 'руб' AND salary_min > 0
WINDOW search AS (PARTITION BY search_id)
QUALIFY place <= 5
