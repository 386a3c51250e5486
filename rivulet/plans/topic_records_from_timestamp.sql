-- Sensor-topic records, once each, from the first offset per partition whose
-- timestamp is at or after 2023-05-04 00:00 UTC.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM topic_records WHERE topic = 'sensor-source'),
f AS (
  SELECT "partition", min("offset") AS start_offset FROM r
  WHERE "timestamp" >= TIMESTAMPTZ '2023-05-04 00:00:00+00' GROUP BY "partition")
SELECT r.topic, r."partition", r."offset", r."timestamp", r.value
FROM r JOIN f ON r."partition" = f."partition" WHERE r."offset" >= f.start_offset
