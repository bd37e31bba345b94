-- The collection as one numbered batch per UTC day.
WITH dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(stored_at)) AS DATE) AS day FROM stored_vacancies
)
SELECT
    CAST(dense_rank() OVER (ORDER BY day) - 1 AS INT) AS batch_no,
    row_number() OVER (PARTITION BY day ORDER BY record_id) - 1 AS pos,
    vacancy_name, company_name, vacancy_link, salary_min, salary_max, salary_currency,
    by_agreement, site
FROM dated
