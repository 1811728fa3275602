SELECT table_name, column_name, value AS bad_value, count(*) AS n_rows
FROM {source_cells} JOIN {source_columns} USING (table_name, column_name)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
