WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body::JSON END -> '$.vacancy[*]' AS batches
    FROM vacancy_archives
), batches AS (
    SELECT file_name, generate_subscripts(batches, 1) - 1 AS batch_no,
           unnest(batches) -> '$[*]' AS records
    FROM documents
), records AS (
    SELECT file_name, batch_no, generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS record
    FROM batches
)
SELECT file_name, batch_no, pos,
       record ->> 'vacancy_name' AS vacancy_name,
       record ->> 'company_name' AS company_name,
       record ->> 'vacancy_link' AS vacancy_link,
       TRY_CAST(record ->> 'salary_min' AS BIGINT) AS salary_min,
       TRY_CAST(record ->> 'salary_max' AS BIGINT) AS salary_max,
       record ->> 'salary_currency' AS salary_currency,
       TRY_CAST(record ->> 'by_agreement' AS BOOLEAN) AS by_agreement,
       record ->> 'site' AS site
FROM records
