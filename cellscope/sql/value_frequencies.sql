-- cells per column key and distinct value, NULL included
WITH cells AS (
  SELECT r.dataset_id, c.column_index, c.column_name, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id))
SELECT dataset_id, column_index, column_name, value, count(*)::BIGINT AS n
FROM cells GROUP BY ALL
