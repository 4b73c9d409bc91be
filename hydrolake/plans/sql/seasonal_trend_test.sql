-- needs: settled
WITH monthly AS (
    SELECT metric, sensor_id, month(hour) AS m, year(hour) AS y, round(avg(value), 6) AS x
    FROM settled WHERE value IS NOT NULL AND metric <> 'wind_direction'
    GROUP BY ALL
), paired AS (
    SELECT metric, sensor_id, count(*) AS pairs, CAST(sum(sign(b.x - a.x)) AS BIGINT) AS s,
           median((b.x - a.x) / (b.y - a.y)) AS slope_per_year
    FROM monthly a JOIN monthly b USING (metric, sensor_id, m)
    WHERE a.y < b.y
    GROUP BY ALL
), ties AS (
    SELECT metric, sensor_id, m, x, count(*) AS t FROM monthly GROUP BY ALL
), seasons AS (
    SELECT metric, sensor_id, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied
    FROM ties GROUP BY ALL
), spread AS (
    SELECT metric, sensor_id, sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS v
    FROM seasons GROUP BY ALL
), scored AS (
    SELECT p.*, CASE WHEN v > 0 THEN (s - sign(s)) / sqrt(v) END AS z
    FROM paired p JOIN spread USING (metric, sensor_id)
)
SELECT metric, sensor_id, pairs, s, slope_per_year, z,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM scored
