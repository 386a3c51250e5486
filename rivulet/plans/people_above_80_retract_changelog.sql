-- Retract changelog of the per-id count of rows with a score above 80.
WITH k AS (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS c
  FROM people_events WHERE score > 80 AND NOT ((score)::VARCHAR ILIKE '%nan'))
SELECT seq, true AS is_add, id, c AS cnt FROM k
UNION ALL
SELECT seq, false AS is_add, id, c - 1 AS cnt FROM k WHERE c > 1
