-- Final keyed people table after applying people_events in seq order to people_store:
-- a known id gets its name replaced, an unknown id is inserted with its first score.
WITH e AS (
  SELECT id,
         first_value(name) OVER (PARTITION BY id ORDER BY seq DESC) AS last_name,
         first_value(score) OVER (PARTITION BY id ORDER BY seq) AS first_score
  FROM people_events),
ev AS (SELECT DISTINCT id, last_name, first_score FROM e)
SELECT coalesce(s.id, ev.id) AS id,
       CASE WHEN ev.id IS NOT NULL THEN ev.last_name ELSE s.name END AS name,
       CASE WHEN s.id IS NOT NULL THEN s.score ELSE ev.first_score END AS score
FROM people_store s FULL OUTER JOIN ev ON s.id = ev.id
