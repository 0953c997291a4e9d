-- every dataset row as one cell per header column
SELECT r.dataset_id, r.row_no, c.column_index, c.column_name, r.fields[c.column_index + 1] AS value
FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)
