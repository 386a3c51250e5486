-- People as pairs (id, score rounded down) with b + 1 and a constant 1.
SELECT seq, id AS a,
       CASE WHEN score IS NULL OR ((score)::VARCHAR ILIKE '%nan') OR isinf(score) THEN NULL ELSE floor(score)::BIGINT + 1 END AS b_plus_one,
       1 AS one
FROM people_events
