-- Running count per distinct raw line in seq order, then its maximum per 5 s
-- arrival-time window sliding by 3 s.
WITH r AS (
  SELECT value, epoch_us(arrival_time) // 1000 AS t,
         row_number() OVER (PARTITION BY value ORDER BY seq) AS running_count
  FROM sensor_lines),
w AS (
  SELECT value, running_count,
         unnest(generate_series(((t - 5000) // 3000 + 1) * 3000, (t // 3000) * 3000, 3000)) AS window_start_ms
  FROM r)
SELECT value, window_start_ms, window_start_ms + 5000 AS window_end_ms, max(running_count) AS max_count
FROM w GROUP BY ALL
