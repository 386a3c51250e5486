-- Rise-then-no-fall alerts per sensor, delay 1000 ms, latched: a fired deadline stays set, marked fired, until a fall clears it.
-- Per sensor in seq order the clock is the largest ts_ms so far and the
-- previous reading starts at 0.0; the walk is a recursive query, one row per step.
WITH RECURSIVE x AS (
  SELECT id, temperature AS v, t_nan AS v_nan,
         max(ts_ms) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS now,
         lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY seq) AS prev,
         lag(t_nan, 1, false) OVER (PARTITION BY id ORDER BY seq) AS prev_nan,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM (SELECT *, ((temperature)::VARCHAR ILIKE '%nan') AS t_nan FROM sensor_readings
        WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL)),
walk(id, n, deadline, fired, emitted) AS (
  SELECT DISTINCT id, 0::BIGINT, NULL::BIGINT, false, NULL::BIGINT FROM x
  UNION ALL
  SELECT id, n,
         CASE WHEN rise AND d_a IS NULL THEN now + 1000 WHEN clr THEN NULL ELSE d_a END,
         CASE WHEN rise AND d_a IS NULL THEN false WHEN clr THEN false ELSE f_a END,
         emitted
  FROM (
    SELECT x.id, x.n, x.now,
           (NOT x.v_nan AND NOT x.prev_nan AND x.v > x.prev) AS rise,
           ((NOT x.v_nan AND NOT x.prev_nan AND x.v < x.prev) OR (NOT x.prev_nan AND x.prev = 0)) AS clr,
           CASE WHEN w.deadline IS NOT NULL AND NOT w.fired AND w.deadline <= x.now THEN w.deadline END AS emitted,
           w.deadline AS d_a,
           (w.fired OR (w.deadline IS NOT NULL AND w.deadline <= x.now)) AS f_a
    FROM walk w JOIN x ON x.id = w.id AND x.n = w.n + 1))
SELECT id, emitted AS alert_ms FROM walk WHERE emitted IS NOT NULL
UNION ALL
SELECT w.id, w.deadline AS alert_ms
FROM walk w JOIN (SELECT id, max(n) AS n FROM x GROUP BY id) l ON w.id = l.id AND w.n = l.n
WHERE w.deadline IS NOT NULL AND NOT w.fired
