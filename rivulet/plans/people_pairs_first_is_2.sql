-- Pairs (id, score rounded down) whose first field is 2.
SELECT seq, id AS a,
       CASE WHEN score IS NULL OR ((score)::VARCHAR ILIKE '%nan') OR isinf(score) THEN NULL ELSE floor(score)::BIGINT END AS b
FROM people_events WHERE id = 2
