-- storage type a schema-inferring reader would give each column
WITH cells AS (
  SELECT r.dataset_id, c.column_index, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)),
v AS (SELECT DISTINCT dataset_id, column_index, value FROM cells WHERE value IS NOT NULL AND value <> ''),
f AS (
  SELECT dataset_id, column_index,
    regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
      AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS is_int,
    regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(value, '[+-]?(NaN|Infinity)')
      OR (regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(value AS DOUBLE))) AS is_double,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
      AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL AS is_ts
  FROM v),
agg AS (SELECT dataset_id, column_index, bool_and(is_int) AS i, bool_and(is_bigint) AS b,
               bool_and(is_double) AS d, bool_and(is_ts) AS t FROM f GROUP BY ALL)
SELECT c.dataset_id, c.column_index, c.column_name,
       CASE WHEN i THEN 'int' WHEN b THEN 'bigint' WHEN d THEN 'double' WHEN t THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM dataset_columns c LEFT JOIN agg USING (dataset_id, column_index)
