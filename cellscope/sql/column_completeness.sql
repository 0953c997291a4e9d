-- rows, blank cells and other cells of every header column
WITH cells AS (
  SELECT r.dataset_id, c.column_index, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)),
agg AS (
  SELECT dataset_id, column_index, count(*) AS n_rows,
         sum(CASE WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 1 ELSE 0 END) AS n_empty
  FROM cells GROUP BY ALL)
SELECT c.dataset_id, c.column_index, c.column_name,
       coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_empty, 0)::BIGINT AS n_empty,
       (coalesce(n_rows, 0) - coalesce(n_empty, 0))::BIGINT AS n_non_empty
FROM dataset_columns c LEFT JOIN agg USING (dataset_id, column_index)
