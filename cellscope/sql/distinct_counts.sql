-- distinct values per header column, NULL counted once
WITH cells AS (
  SELECT r.dataset_id, c.column_index, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)),
agg AS (SELECT dataset_id, column_index, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n
        FROM cells GROUP BY ALL)
SELECT c.dataset_id, c.column_index, c.column_name, coalesce(n, 0)::BIGINT AS n_distinct
FROM dataset_columns c LEFT JOIN agg USING (dataset_id, column_index)
