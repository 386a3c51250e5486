-- Every kept token with its word's count so far in (line_id, position) order.
WITH t AS (
  SELECT line_id, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word,
         unnest(range(len(list_filter(string_split(value, ' '), lambda x: x <> '')))) AS position
  FROM text_lines)
SELECT line_id, position::INT AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM t
