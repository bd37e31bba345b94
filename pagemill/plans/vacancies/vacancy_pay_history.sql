-- Each link's runs of consecutive loads with equal pay.
WITH marked AS (
    SELECT
        *,
        (salary_min, salary_max, salary_currency) IS DISTINCT FROM
            lag((salary_min, salary_max, salary_currency))
            OVER (PARTITION BY vacancy_link ORDER BY stored_at, record_id) AS starts_run
    FROM stored_vacancies
    WHERE vacancy_link IS NOT NULL
      AND salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_currency IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_run)
            OVER (PARTITION BY vacancy_link ORDER BY stored_at, record_id) AS run
    FROM marked
)
SELECT
    vacancy_link,
    CAST(run AS INT) AS version,
    salary_min, salary_max, salary_currency,
    min(stored_at) AS valid_from,
    lead(min(stored_at)) OVER (PARTITION BY vacancy_link ORDER BY run) AS valid_to,
    count(*) AS copies
FROM numbered
GROUP BY vacancy_link, run, salary_min, salary_max, salary_currency
