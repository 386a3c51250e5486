-- Per id, its non-null scores numbered from 0 in seq order.
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1)::INTEGER AS idx, score
FROM people_events WHERE score IS NOT NULL
