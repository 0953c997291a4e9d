-- the five most frequent values per column, ties by value with NULL first
WITH cells AS (
  SELECT r.dataset_id, c.column_index, c.column_name, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)),
freq AS (SELECT dataset_id, column_index, column_name, value, count(*)::BIGINT AS n FROM cells GROUP BY ALL),
ranked AS (
  SELECT dataset_id, column_index, column_name,
         row_number() OVER (PARTITION BY dataset_id, column_index ORDER BY n DESC, value ASC NULLS FIRST)::INT AS rank,
         value, n
  FROM freq)
SELECT * FROM ranked WHERE rank <= 5
