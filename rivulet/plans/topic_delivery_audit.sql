SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS repeats, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_records GROUP BY topic, partition
