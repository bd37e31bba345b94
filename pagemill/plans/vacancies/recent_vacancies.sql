-- The rows of the last 24 hours of loads, and whether their link is older than that.
WITH dated AS (
    SELECT
        *,
        max(stored_at) OVER () - INTERVAL 24 HOURS AS cutoff,
        min(stored_at) OVER (PARTITION BY vacancy_link) AS first_stored_at
    FROM stored_vacancies
)
SELECT
    record_id, vacancy_link, vacancy_name, salary_min, stored_at,
    first_stored_at > cutoff AS is_new
FROM dated
WHERE vacancy_link IS NOT NULL AND stored_at > cutoff
