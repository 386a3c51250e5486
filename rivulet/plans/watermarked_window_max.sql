-- 8 s windows in arrival order with a 1 s out-of-order bound: max over the kept rows,
-- one row per window that kept a row.
WITH r AS (
  SELECT id, seq, ts_ms, temperature,
         ts_ms - (((ts_ms % 8000) + 8000) % 8000) AS window_start_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM sensor_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL)
SELECT id, window_start_ms, window_start_ms + 8000 AS window_end_ms, max(temperature) AS max_temperature
FROM r WHERE NOT coalesce(window_start_ms + 8000 - 1 <= max_before - 1000, false)
GROUP BY id, window_start_ms
