SELECT table_name, gap_start, gap_end, pause // 1000000 AS gap_seconds,
       if(pause > 604800e6, 'error', 'warn') AS status, backlog_rows
FROM (
    SELECT table_name, loaded_at AS gap_end, count(*) AS backlog_rows,
           lag(loaded_at) OVER (PARTITION BY table_name ORDER BY loaded_at) AS gap_start,
           epoch_us(gap_end) - epoch_us(gap_start) AS pause
    FROM {source_loads}
    GROUP BY table_name, loaded_at
)
WHERE pause > 86400e6
