-- Maximum temperature per sensor per 10-second window of arrival time.
WITH r AS (SELECT id, temperature, epoch_us(arrival_time) // 1000 AS t FROM sensor_readings)
SELECT id, t - (t % 10000) AS window_start_ms, t - (t % 10000) + 10000 AS window_end_ms,
       max(temperature) AS max_temperature
FROM r WHERE temperature IS NOT NULL GROUP BY ALL
