SELECT table_name, column_name, row_id
FROM {source_cells} JOIN {source_columns} USING (table_name, column_name)
WHERE must_be_filled AND value IS NULL
