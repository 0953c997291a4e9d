-- character 3- to 7-gram counts inside padded lower-cased words of each example
WITH words AS (
  SELECT example_id, ' ' || w || ' ' AS w
  FROM (SELECT example_id, unnest(regexp_split_to_array(lower(example), '[ \t\n\x0B\f\r]+')) AS w FROM training_examples)
  WHERE w <> ''),
grams AS (
  SELECT example_id, substr(w, s, k) AS gram
  FROM words, range(3, 8) AS r(k), range(1, 1 + length(w)) AS q(s)
  WHERE k <= length(w) AND s + k - 1 <= length(w))
SELECT example_id, gram, count(*)::BIGINT AS tf FROM grams GROUP BY ALL
