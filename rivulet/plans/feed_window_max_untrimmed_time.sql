-- Sensor lines parsed with the time field untrimmed, then 8 s event-time windows
-- with a 1 s out-of-order bound in seq order: max over the rows kept.
WITH f AS (
  SELECT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM sensor_lines),
g AS (
  SELECT seq, len(p) AS n, p[1] AS id, p[2] AS ts_t,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS te_t
  FROM f),
h AS (
  SELECT seq, n, id,
         CASE WHEN regexp_full_match(ts_t, '[+-]?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(te_t, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(te_t AS DOUBLE) END AS temperature
  FROM g),
r AS (
  SELECT id, seq, ts_ms, temperature,
         ts_ms - (((ts_ms % 8000) + 8000) % 8000) AS window_start_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM h WHERE n >= 3 AND ts_ms IS NOT NULL AND temperature IS NOT NULL)
SELECT id, window_start_ms, window_start_ms + 8000 AS window_end_ms, max(temperature) AS max_temperature
FROM r WHERE NOT coalesce(window_start_ms + 8000 - 1 <= max_before - 1000, false)
GROUP BY id, window_start_ms
