-- Rows with a score above 80, counted per id.
SELECT id, count(*) AS cnt FROM people_events WHERE score > 80 AND NOT ((score)::VARCHAR ILIKE '%nan') GROUP BY id
