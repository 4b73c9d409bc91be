-- needs: settled, stations_typed
WITH days AS (
    SELECT sensor_id, CAST(hour AS DATE) AS day, min(station_id) AS station_id,
           min(value) AS low, max(value) AS high
    FROM settled WHERE metric = 'temperature'
    GROUP BY ALL HAVING count(value) >= 20
), angles AS (
    SELECT d.*, radians(s.latitude) AS f, 2 * pi() * dayofyear(day) / 365 AS w,
           0.409 * sin(2 * pi() * dayofyear(day) / 365 - 1.39) AS d
    FROM days d JOIN stations_typed s ON d.station_id = s.station_id
    WHERE s.x IS NOT NULL AND s.y IS NOT NULL
), suns AS (
    SELECT *, CASE WHEN abs(tan(f) * tan(d)) <= 1 THEN acos(-tan(f) * tan(d)) END AS s FROM angles
), radiation AS (
    SELECT *, 1440 / pi() * 0.0820 * (1 + 0.033 * cos(w))
              * (s * sin(f) * sin(d) + cos(f) * cos(d) * sin(s)) AS ra
    FROM suns
)
SELECT sensor_id, day, station_id, ra,
       0.0023 * 0.408 * ra * ((high + low) / 2 + 17.8) * sqrt(high - low) AS et0_mm
FROM radiation
