-- People lines the parser rejects, with their seq and raw value.
SELECT l.seq, l.value FROM people_lines l
WHERE l.seq NOT IN (
  SELECT seq FROM (
    SELECT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM people_lines)
  WHERE len(p) >= 3
    AND regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL
    AND regexp_full_match(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'))
