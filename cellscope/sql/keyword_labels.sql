-- keyword-rule labels of value-count values
WITH f AS (SELECT split_part(stem, '.', 1) AS dataset_id, 0 AS column_index,
       regexp_extract(stem, '^[^.]*\.(.*)$', 1) AS column_name, value,
       CASE WHEN regexp_full_match(regexp_replace(n, '^ +| +$', '', 'g'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(n, '^ +| +$', '', 'g') AS BIGINT) END AS n
FROM (SELECT regexp_replace(file_name, '\.txt\.gz$', '') AS stem, value, n FROM value_counts))
SELECT dataset_id, column_name, value, n,
  CASE WHEN value IS NULL THEN NULL
     WHEN value = '-' THEN 'other'
     WHEN contains(value, 'PARK') THEN 'park_playground'
     WHEN contains(value, 'INC') OR contains(value, 'LLC') THEN 'business_name'
     WHEN contains(value, 'SCHOOL') OR contains(value, 'ACADEMY') OR contains(value, 'CAMPUS') THEN 'school_name'
END AS label
FROM f
