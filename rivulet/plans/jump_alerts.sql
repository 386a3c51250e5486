-- Readings that differ from the sensor's previous reading by more than 10.
WITH r AS (
  SELECT seq, id, temperature, t_nan,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature,
         lag(t_nan, 1, false) OVER (PARTITION BY id ORDER BY seq) AS prev_nan
  FROM (SELECT *, ((temperature)::VARCHAR ILIKE '%nan') AS t_nan FROM sensor_readings WHERE temperature IS NOT NULL))
SELECT seq, id, prev_temperature, temperature FROM r
WHERE prev_temperature IS NOT NULL AND NOT t_nan AND NOT prev_nan
  AND abs(temperature - prev_temperature) > 10
  AND NOT ((abs(temperature - prev_temperature))::VARCHAR ILIKE '%nan')
