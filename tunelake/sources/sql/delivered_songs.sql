-- The sound lines of the catalogue deliveries, typed.
WITH tokens AS (
    SELECT line_id, ltrim(line, chr(65279)) || ',' AS text,
           regexp_extract_all(text, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM song_lines
), fields AS (
    SELECT line_id, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM tokens
    WHERE len(raw) = 14 AND array_to_string(raw, ',') || ',' = text
)
SELECT line_id, f[1] AS song_id, f[2] AS title, f[3] AS artist_id, f[4] AS artist_name,
       f[5] AS artist_location, TRY_CAST(f[6] AS DOUBLE) AS artist_latitude,
       TRY_CAST(f[7] AS DOUBLE) AS artist_longitude, TRY_CAST(f[8] AS DOUBLE) AS duration,
       TRY_CAST(f[9] AS INT) AS key, TRY_CAST(f[10] AS DOUBLE) AS key_confidence,
       TRY_CAST(f[11] AS DOUBLE) AS loudness, TRY_CAST(f[12] AS DOUBLE) AS song_hotttnesss,
       TRY_CAST(f[13] AS DOUBLE) AS tempo, TRY_CAST(f[14] AS INT) AS year
FROM fields
WHERE f[1] IS DISTINCT FROM 'song_id'
  AND list_bool_and([x IS NULL OR isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE FOR x IN f[6:8] || f[10:13]])
  AND list_bool_and([
      x IS NULL OR (regexp_full_match(x, '\s*[+-]?\d+\s*') AND TRY_CAST(x AS INT) IS NOT NULL)
      FOR x IN [f[9], f[14]]
  ])
