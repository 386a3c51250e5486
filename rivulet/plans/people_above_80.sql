-- People rows with a score above 80 (null and NaN are not).
SELECT seq, id, name, score FROM people_events WHERE score > 80 AND NOT ((score)::VARCHAR ILIKE '%nan')
