-- needs: daily_rain, stations_typed
WITH nodes AS (
    SELECT 120000.0 + 10000.0 * i AS x, 3990000.0 + 10000.0 * j AS y
    FROM range(0, 49) AS a(i), range(0, 23) AS b(j)
), g AS (
    SELECT d.day, d.rain_mm, s.x AS sx, s.y AS sy
    FROM daily_rain d JOIN stations_typed s ON d.station_id = s.station_id
    WHERE d.rain_mm IS NOT NULL AND d.hours_reported >= 20 AND s.x IS NOT NULL AND s.y IS NOT NULL
), pairs AS (
    SELECT n.x, n.y, g.day, g.rain_mm,
           sqrt((g.sx - n.x) * (g.sx - n.x) + (g.sy - n.y) * (g.sy - n.y)) AS d
    FROM nodes n JOIN g ON abs(g.sx - n.x) <= 30000 AND abs(g.sy - n.y) <= 30000
)
SELECT x, y, day,
       CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(rain_mm) FILTER (WHERE d = 0)
            ELSE sum(rain_mm / (d * d)) / sum(1 / (d * d)) END AS rain_mm,
       count(*) AS gauges
FROM pairs WHERE d <= 30000 GROUP BY x, y, day
