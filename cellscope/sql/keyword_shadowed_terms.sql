-- vocabulary terms a pattern or keyword rule labels first
WITH d AS (SELECT DISTINCT label, term AS value FROM (SELECT regexp_replace(file_name, '\.csv$', '') AS label, regexp_replace(line, '[ \t\r\n]+$', '') AS term
FROM dictionary_lines
WHERE line_no > 1 AND regexp_replace(line, '[ \t\r\n]+$', '') <> ''))
SELECT label, value AS term, coalesce(CASE WHEN value IS NULL THEN NULL
     WHEN regexp_matches(value, '^(\+[0-9]{1,2}[ \t\n\x0B\f\r])?\(?[0-9]{3}\)?[ \t\n\x0B\f\r.-]?[0-9]{3}[ \t\n\x0B\f\r.-]?[0-9]{4}') THEN 'phone_number'
     WHEN regexp_matches(value, '^[0-9]{5}(-[0-9]{4})?\z') THEN 'zip_code'
     WHEN regexp_matches(value, '^\([+-]?(90(\.0+)?|[1-8][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?),[ \t\n\x0B\f\r]*[+-]?(180(\.0+)?|1[0-7][0-9](\.[0-9]+)?|[1-9][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?)\)') THEN 'lat_lon_cord'
     WHEN regexp_matches(value, '(?i)^(https?://)?[A-Za-z0-9_.-]+\.[A-Za-z0-9_.-][A-Za-z0-9_.~:/?#\[\]@!$&''()*+,;=-]+\z')
       OR regexp_matches(value, '(?i)https?://[!-_a-z]') THEN 'website'
END, CASE WHEN value IS NULL THEN NULL
     WHEN value = '-' THEN 'other'
     WHEN contains(value, 'PARK') THEN 'park_playground'
     WHEN contains(value, 'INC') OR contains(value, 'LLC') THEN 'business_name'
     WHEN contains(value, 'SCHOOL') OR contains(value, 'ACADEMY') OR contains(value, 'CAMPUS') THEN 'school_name'
END) AS rule_label
FROM d WHERE coalesce(CASE WHEN value IS NULL THEN NULL
     WHEN regexp_matches(value, '^(\+[0-9]{1,2}[ \t\n\x0B\f\r])?\(?[0-9]{3}\)?[ \t\n\x0B\f\r.-]?[0-9]{3}[ \t\n\x0B\f\r.-]?[0-9]{4}') THEN 'phone_number'
     WHEN regexp_matches(value, '^[0-9]{5}(-[0-9]{4})?\z') THEN 'zip_code'
     WHEN regexp_matches(value, '^\([+-]?(90(\.0+)?|[1-8][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?),[ \t\n\x0B\f\r]*[+-]?(180(\.0+)?|1[0-7][0-9](\.[0-9]+)?|[1-9][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?)\)') THEN 'lat_lon_cord'
     WHEN regexp_matches(value, '(?i)^(https?://)?[A-Za-z0-9_.-]+\.[A-Za-z0-9_.-][A-Za-z0-9_.~:/?#\[\]@!$&''()*+,;=-]+\z')
       OR regexp_matches(value, '(?i)https?://[!-_a-z]') THEN 'website'
END, CASE WHEN value IS NULL THEN NULL
     WHEN value = '-' THEN 'other'
     WHEN contains(value, 'PARK') THEN 'park_playground'
     WHEN contains(value, 'INC') OR contains(value, 'LLC') THEN 'business_name'
     WHEN contains(value, 'SCHOOL') OR contains(value, 'ACADEMY') OR contains(value, 'CAMPUS') THEN 'school_name'
END) IS NOT NULL
