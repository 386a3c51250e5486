-- Running count per sensor in seq order, then its maximum per 5 s window sliding by 3 s.
WITH r AS (
  SELECT id, epoch_us(arrival_time) // 1000 AS t,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS running_count
  FROM sensor_readings),
w AS (
  SELECT id, running_count,
         unnest(generate_series(((t - 5000) // 3000 + 1) * 3000, (t // 3000) * 3000, 3000)) AS window_start_ms
  FROM r)
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms, max(running_count) AS max_count
FROM w GROUP BY ALL
