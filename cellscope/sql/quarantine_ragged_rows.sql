-- rows whose field count differs from the header width, or without a header
WITH h AS (SELECT dataset_id, count(*) AS w FROM dataset_columns GROUP BY 1)
SELECT r.dataset_id, r.row_no, len(r.fields)::INT AS n_fields, coalesce(h.w, 0)::INT AS n_header,
       CASE WHEN h.w IS NULL THEN 'no_header' WHEN len(r.fields) < h.w THEN 'short' ELSE 'long' END AS reason
FROM dataset_rows r LEFT JOIN h USING (dataset_id)
WHERE h.w IS NULL OR len(r.fields) <> h.w
