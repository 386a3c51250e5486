SELECT seq, CASE WHEN temperature < 30 THEN 'cold' ELSE 'main' END AS output, id, temperature
FROM sensor_readings WHERE temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan'
UNION ALL
SELECT seq, 'frost', id, temperature
FROM sensor_readings WHERE temperature < 0 AND CAST(temperature AS VARCHAR) <> 'nan'
