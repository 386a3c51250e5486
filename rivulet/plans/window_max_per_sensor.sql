-- Maximum temperature per sensor per 8-second event-time window; late rows count.
SELECT id,
       ts_ms - (((ts_ms % 8000) + 8000) % 8000) AS window_start_ms,
       ts_ms - (((ts_ms % 8000) + 8000) % 8000) + 8000 AS window_end_ms,
       max(temperature) AS max_temperature
FROM sensor_readings
WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
