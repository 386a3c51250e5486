-- Good people lines: at least three comma fields once trailing empty ones go,
-- a trimmed 64-bit integer id, the name untouched and a trimmed decimal score.
WITH f AS (
  SELECT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM people_lines),
g AS (
  SELECT seq, len(p) AS n, p[2] AS name,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_t,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sc_t
  FROM f),
h AS (
  SELECT seq, n, name,
         CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(sc_t, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(sc_t AS DOUBLE) END AS score
  FROM g)
SELECT seq, id, name, score FROM h
WHERE n >= 3 AND id IS NOT NULL AND score IS NOT NULL
