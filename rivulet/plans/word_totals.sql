-- Count of every word split at single spaces, empty tokens dropped.
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) WHERE word <> ''
GROUP BY word
