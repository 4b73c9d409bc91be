WITH p AS (
    SELECT name, string_split(trim(point.coordinates), ',') AS parts FROM placemarks
), v AS (
    SELECT name, TRY_CAST(trim(parts[1]) AS DOUBLE) AS a, TRY_CAST(trim(parts[2]) AS DOUBLE) AS b,
           TRY_CAST(trim(parts[3]) AS DOUBLE) AS c
    FROM p
)
SELECT name, CASE WHEN isfinite(a) THEN a END AS longitude,
       CASE WHEN isfinite(b) THEN b END AS latitude, CASE WHEN isfinite(c) THEN c END AS altitude
FROM v
