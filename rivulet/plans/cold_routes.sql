-- Every reading routed 'cold' below 30 degrees, else 'main' (null and NaN go to main).
SELECT seq,
       CASE WHEN temperature < 30 AND NOT ((temperature)::VARCHAR ILIKE '%nan') THEN 'cold' ELSE 'main' END AS route,
       id, ts_ms, temperature
FROM sensor_readings
