-- first and last five text cells per column in code-point order
WITH cells AS (
  SELECT r.dataset_id, c.column_index, c.column_name, r.fields[c.column_index + 1] AS value
  FROM dataset_rows r JOIN dataset_columns c USING (dataset_id)),
freq AS (SELECT dataset_id, column_index, column_name, value, count(*)::BIGINT AS n FROM cells GROUP BY ALL),
trimmed AS (SELECT *, regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM freq),
parsed AS (SELECT *, TRY_CAST(t AS DOUBLE) AS d,
    CASE
      WHEN regexp_full_match(t, '([0-9]{4})-([0-9]{2})-([0-9]{2})') THEN CASE WHEN 0 <= 59 AND 0 <= 59 THEN try(make_timestamp(TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 2) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 3) AS INTEGER), 0, 0, 0)) END
      WHEN regexp_full_match(t, '([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN CASE WHEN TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 5) AS INTEGER) <= 59 AND TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 6) AS INTEGER) <= 59 THEN try(make_timestamp(TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 1) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 2) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 3) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 4) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 5) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 6) AS INTEGER))) END
      WHEN regexp_full_match(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?') THEN CASE WHEN CASE WHEN regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 4) = '' THEN 0 ELSE TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 6) AS INTEGER) END <= 59 AND CASE WHEN regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 4) = '' THEN 0 ELSE TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 7) AS INTEGER) END <= 59 THEN try(make_timestamp(TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 3) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 1) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 2) AS INTEGER), CASE WHEN regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 4) = '' THEN 0 WHEN upper(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 9)) = '' THEN CASE WHEN TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 5) AS INTEGER) <= 23 THEN TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 5) AS INTEGER) END WHEN TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 5) AS INTEGER) BETWEEN 1 AND 12 THEN CASE WHEN upper(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 9)) = 'AM' THEN TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 5) AS INTEGER) % 12 ELSE TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 5) AS INTEGER) % 12 + 12 END END, CASE WHEN regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 4) = '' THEN 0 ELSE TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 6) AS INTEGER) END, CASE WHEN regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 4) = '' THEN 0 ELSE TRY_CAST(regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}):([0-9]{2})( ([AaPp][Mm]))?)?$', 7) AS INTEGER) END)) END
      WHEN regexp_full_match(t, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})') THEN CASE WHEN 0 <= 59 AND 0 <= 59 THEN try(make_timestamp(TRY_CAST(regexp_extract(t, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2) AS INTEGER), TRY_CAST(regexp_extract(t, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3) AS INTEGER), 0, 0, 0)) END
      WHEN regexp_full_match(t, '([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})') THEN CASE WHEN 0 <= 59 AND 0 <= 59 THEN try(make_timestamp(TRY_CAST(regexp_extract(t, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS INTEGER), CASE lower(regexp_extract(t, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, TRY_CAST(regexp_extract(t, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS INTEGER), 0, 0, 0)) END
      WHEN regexp_full_match(t, '([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})') THEN CASE WHEN 0 <= 59 AND 0 <= 59 THEN try(make_timestamp(TRY_CAST(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 3) AS INTEGER), CASE WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('january', 'jan') THEN 1 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('february', 'feb') THEN 2 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('march', 'mar') THEN 3 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('april', 'apr') THEN 4 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('may', 'may') THEN 5 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('june', 'jun') THEN 6 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('july', 'jul') THEN 7 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('august', 'aug') THEN 8 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('september', 'sep') THEN 9 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('october', 'oct') THEN 10 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('november', 'nov') THEN 11 WHEN lower(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)) IN ('december', 'dec') THEN 12 END, TRY_CAST(regexp_extract(t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 2) AS INTEGER), 0, 0, 0)) END
    END AS ts
  FROM trimmed),
typed AS (
  SELECT dataset_id, column_index, column_name, value, n, t, ts,
    CASE WHEN value IS NULL OR t = '' THEN 'empty'
         WHEN regexp_full_match(t, '[+-]?[0-9]+') AND isfinite(d) THEN 'INTEGER (LONG)'
         WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(d) THEN 'REAL'
         WHEN ts IS NOT NULL THEN 'DATE/TIME'
         ELSE 'TEXT' END AS cell_type
  FROM parsed),
expanded AS (SELECT dataset_id, column_index, column_name, value FROM typed, generate_series(1, least(n, 5)) AS g(i) WHERE cell_type = 'TEXT'),
ranked AS (SELECT dataset_id, column_index, column_name, 'first' AS side, row_number() OVER (PARTITION BY dataset_id, column_index ORDER BY value) AS rank, value
  FROM expanded UNION ALL SELECT dataset_id, column_index, column_name, 'last' AS side, row_number() OVER (PARTITION BY dataset_id, column_index ORDER BY value DESC) AS rank, value
  FROM expanded)
SELECT dataset_id, column_index, column_name, side, rank::INT AS rank, value FROM ranked WHERE rank <= 5
