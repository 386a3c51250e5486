-- Good sensor lines: at least three comma fields once trailing empty ones go,
-- id untouched, a 64-bit integer time and a decimal temperature, both trimmed.
WITH f AS (
  SELECT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM sensor_lines),
g AS (
  SELECT seq, len(p) AS n, p[1] AS id,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_t,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS te_t
  FROM f),
h AS (
  SELECT seq, n, id,
         CASE WHEN regexp_full_match(ts_t, '[+-]?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(te_t, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(te_t AS DOUBLE) END AS temperature
  FROM g)
SELECT seq, id, ts_ms, temperature FROM h
WHERE n >= 3 AND ts_ms IS NOT NULL AND temperature IS NOT NULL
