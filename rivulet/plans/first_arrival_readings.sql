-- One row per (id, ts_ms, temperature): the first arrival, columns unchanged.
SELECT seq, id, ts_ms, temperature, arrival_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms, temperature ORDER BY seq) AS k
  FROM sensor_readings) WHERE k = 1
