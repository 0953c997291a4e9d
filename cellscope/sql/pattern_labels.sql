-- phone, ZIP, coordinate and website labels of value-count values
WITH f AS (SELECT split_part(stem, '.', 1) AS dataset_id, 0 AS column_index,
       regexp_extract(stem, '^[^.]*\.(.*)$', 1) AS column_name, value,
       CASE WHEN regexp_full_match(regexp_replace(n, '^ +| +$', '', 'g'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(n, '^ +| +$', '', 'g') AS BIGINT) END AS n
FROM (SELECT regexp_replace(file_name, '\.txt\.gz$', '') AS stem, value, n FROM value_counts))
SELECT dataset_id, column_name, value, n,
  CASE WHEN value IS NULL THEN NULL
     WHEN regexp_matches(value, '^(\+[0-9]{1,2}[ \t\n\x0B\f\r])?\(?[0-9]{3}\)?[ \t\n\x0B\f\r.-]?[0-9]{3}[ \t\n\x0B\f\r.-]?[0-9]{4}') THEN 'phone_number'
     WHEN regexp_matches(value, '^[0-9]{5}(-[0-9]{4})?\z') THEN 'zip_code'
     WHEN regexp_matches(value, '^\([+-]?(90(\.0+)?|[1-8][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?),[ \t\n\x0B\f\r]*[+-]?(180(\.0+)?|1[0-7][0-9](\.[0-9]+)?|[1-9][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?)\)') THEN 'lat_lon_cord'
     WHEN regexp_matches(value, '(?i)^(https?://)?[A-Za-z0-9_.-]+\.[A-Za-z0-9_.-][A-Za-z0-9_.~:/?#\[\]@!$&''()*+,;=-]+\z')
       OR regexp_matches(value, '(?i)https?://[!-_a-z]') THEN 'website'
END AS label
FROM f
