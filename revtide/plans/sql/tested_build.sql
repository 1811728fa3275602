WITH failing AS (
    SELECT model, count(*) AS checks FROM {quality_report} WHERE failures > 0 GROUP BY ALL
), skipped AS (
    SELECT DISTINCT u.model, true AS skip FROM {model_inputs} u JOIN failing f ON f.model = u.input
)
SELECT model,
       CASE WHEN skip THEN 'skipped' WHEN checks > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skip, NULL, coalesce(checks, 0)) AS failed_checks,
       if(skip, NULL, n) AS row_count
FROM {model_sizes} LEFT JOIN failing USING (model) LEFT JOIN skipped USING (model)
