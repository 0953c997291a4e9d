-- light profile: only NULL is empty; top five values in rank order
WITH cells AS (
  SELECT r.dataset_id, c.column_index, c.column_name, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)),
freq AS (SELECT dataset_id, column_index, value, count(*)::BIGINT AS n FROM cells GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, column_index ORDER BY n DESC, value ASC NULLS FIRST) AS rank
  FROM freq),
per_col AS (
  SELECT dataset_id, column_index, sum(n) AS n_rows,
         sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS n_empty, count(*) AS n_distinct,
         list(value ORDER BY rank) FILTER (WHERE rank <= 5) AS top
  FROM ranked GROUP BY ALL)
SELECT c.dataset_id, c.column_index, c.column_name,
       (coalesce(n_rows, 0) - coalesce(n_empty, 0))::BIGINT AS n_non_empty,
       coalesce(n_empty, 0)::BIGINT AS n_empty, coalesce(n_distinct, 0)::BIGINT AS n_distinct,
       coalesce(top, []::VARCHAR[]) AS frequent_values
FROM dataset_columns c LEFT JOIN per_col USING (dataset_id, column_index)
