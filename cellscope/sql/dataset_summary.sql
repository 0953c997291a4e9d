-- per listed dataset: file present, rows, width, ragged rows, blank-cell share
WITH listed AS (
  SELECT DISTINCT regexp_replace(dataset_id, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS dataset_id FROM dataset_list),
h AS (SELECT dataset_id, count(*) AS w FROM dataset_columns GROUP BY 1),
r AS (
  SELECT r.dataset_id, count(*) AS n_rows, sum(CASE WHEN len(r.fields) <> coalesce(h.w, 0) THEN 1 ELSE 0 END) AS n_ragged
  FROM dataset_rows r LEFT JOIN h USING (dataset_id) GROUP BY 1),
cells AS (
  SELECT r.dataset_id, count(*) AS n_cells,
         sum(CASE WHEN r.fields[c.column_index + 1] IS NULL
                    OR regexp_full_match(r.fields[c.column_index + 1], '[ \t\r\n]*') THEN 1 ELSE 0 END) AS n_blank
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id) GROUP BY 1)
SELECT l.dataset_id, h.w IS NOT NULL AS has_file, coalesce(r.n_rows, 0)::BIGINT AS n_rows,
       coalesce(h.w, 0)::INT AS n_columns, coalesce(r.n_ragged, 0)::BIGINT AS n_ragged,
       CASE WHEN coalesce(cells.n_cells, 0) > 0 THEN cells.n_blank / cells.n_cells END AS empty_share
FROM listed l LEFT JOIN h USING (dataset_id) LEFT JOIN r USING (dataset_id) LEFT JOIN cells USING (dataset_id)
WHERE l.dataset_id <> ''
