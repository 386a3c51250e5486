-- 8 s windows in arrival order with a 1 s out-of-order bound: max over kept rows,
-- and counts of kept, dropped and out-of-order rows.
WITH r AS (
  SELECT id, seq, ts_ms, temperature,
         ts_ms - (((ts_ms % 8000) + 8000) % 8000) AS window_start_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM sensor_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL),
f AS (
  SELECT *, coalesce(window_start_ms + 8000 - 1 <= max_before - 1000, false) AS late FROM r)
SELECT id, window_start_ms, window_start_ms + 8000 AS window_end_ms,
       max(temperature) FILTER (WHERE NOT late) AS max_temperature,
       count(*) FILTER (WHERE NOT late) AS kept,
       count(*) FILTER (WHERE late) AS dropped,
       count(*) FILTER (WHERE NOT late AND ts_ms < max_before) AS out_of_order
FROM f GROUP BY id, window_start_ms
