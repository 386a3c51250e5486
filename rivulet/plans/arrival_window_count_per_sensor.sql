-- Readings per sensor per 5-second window of arrival time.
WITH r AS (SELECT id, epoch_us(arrival_time) // 1000 AS t FROM sensor_readings)
SELECT id, t - (t % 5000) AS window_start_ms, t - (t % 5000) + 5000 AS window_end_ms, count(*) AS cnt
FROM r GROUP BY ALL
