-- Running score sum per id in seq order; the name is the id's first row's.
SELECT seq, id,
       first_value(name) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS name,
       sum(score) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS score_sum
FROM people_events
