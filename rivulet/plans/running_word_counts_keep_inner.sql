-- Tokens of non-empty lines split at single spaces, leading and inner empty tokens
-- kept and trailing ones dropped, each with its word's count so far.
WITH l AS (
  SELECT line_id, rtrim(value, ' ') AS v FROM text_lines WHERE length(value) > 0),
s AS (
  SELECT line_id, CASE WHEN v = '' THEN []::VARCHAR[] ELSE string_split(v, ' ') END AS p FROM l),
t AS (SELECT line_id, unnest(p) AS word, unnest(range(len(p))) AS position FROM s)
SELECT line_id, position::INT AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM t
