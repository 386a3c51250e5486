-- People ids and text lines merged into one output, each side mapped on its own.
SELECT 'number' AS side, seq AS src_id, 0 AS number_first, id AS number_second,
       NULL::VARCHAR AS line_text, NULL::INTEGER AS line_one FROM people_events
UNION ALL
SELECT 'line', line_id, NULL, NULL, value, 1 FROM text_lines
