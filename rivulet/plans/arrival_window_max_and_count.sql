SELECT id, w AS window_start_ms, w + 10000 AS window_end_ms, max(temperature) AS max_temperature, count(*) AS cnt
FROM (SELECT id, temperature, CAST(floor(epoch_us(arrival_time) / 10000000.0) AS BIGINT) * 10000 AS w
      FROM sensor_readings WHERE temperature IS NOT NULL)
GROUP BY id, w
