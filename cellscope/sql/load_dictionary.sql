-- labelled vocabulary: one term per line after the header
SELECT regexp_replace(file_name, '\.csv$', '') AS label, regexp_replace(line, '[ \t\r\n]+$', '') AS term
FROM dictionary_lines
WHERE line_no > 1 AND regexp_replace(line, '[ \t\r\n]+$', '') <> ''
