SELECT table_name, column_name, count(row_id) AS row_count,
       count(row_id) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       if(data_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS text_length
FROM {source_columns} LEFT JOIN {source_cells} USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
