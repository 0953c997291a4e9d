-- value/count lines keyed by the file name; unreadable counts are NULL
SELECT split_part(stem, '.', 1) AS dataset_id, 0 AS column_index,
       regexp_extract(stem, '^[^.]*\.(.*)$', 1) AS column_name, value,
       CASE WHEN regexp_full_match(regexp_replace(n, '^ +| +$', '', 'g'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(n, '^ +| +$', '', 'g') AS BIGINT) END AS n
FROM (SELECT regexp_replace(file_name, '\.txt\.gz$', '') AS stem, value, n FROM value_counts)
