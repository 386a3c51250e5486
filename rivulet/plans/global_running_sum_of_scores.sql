-- Running sum of the rounded-down score over the whole stream in seq order.
SELECT seq,
       sum(CASE WHEN score IS NULL OR ((score)::VARCHAR ILIKE '%nan') OR isinf(score) THEN NULL ELSE floor(score)::BIGINT END)
         OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM people_events
