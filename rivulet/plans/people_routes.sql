-- Every people row with its route: 'high' when id > 8, else 'low'.
SELECT seq, CASE WHEN id > 8 THEN 'high' ELSE 'low' END AS route, id, name, score FROM people_events
