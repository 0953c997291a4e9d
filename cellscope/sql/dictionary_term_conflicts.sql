-- terms listed under two or more labels
WITH d AS (SELECT regexp_replace(file_name, '\.csv$', '') AS label, regexp_replace(line, '[ \t\r\n]+$', '') AS term
FROM dictionary_lines
WHERE line_no > 1 AND regexp_replace(line, '[ \t\r\n]+$', '') <> '')
SELECT term, list(DISTINCT label ORDER BY label) AS labels, count(*)::BIGINT AS n_lines
FROM d GROUP BY term HAVING count(DISTINCT label) >= 2
