WITH cells AS {source_cells}
SELECT table_name, column_name, row_id, TRY_CAST(value AS BIGINT) AS missing_id
FROM cells child JOIN {source_columns} USING (table_name, column_name)
WHERE parent IS NOT NULL AND value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cells p
    WHERE p.table_name = parent AND p.column_name = child.column_name AND p.value = child.value
)
