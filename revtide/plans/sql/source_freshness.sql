SELECT table_name, max_loaded_at, age // 1000000 AS age_seconds,
       CASE WHEN age <= 86400e6 THEN 'pass' WHEN age <= 604800e6 THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT table_name, max(loaded_at) AS max_loaded_at,
           epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max(loaded_at)) AS age
    FROM {source_columns} LEFT JOIN {source_loads} USING (table_name)
    WHERE column_name = 'loaded_at'
    GROUP BY table_name
)
