-- needs: settled
WITH wet AS (
    SELECT sensor_id, hour, value,
           CASE WHEN hour - lag(hour) OVER s > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS starts
    FROM settled WHERE metric = 'pluviometer' AND value > 0
    WINDOW s AS (PARTITION BY sensor_id ORDER BY hour)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY hour) AS storm FROM wet
), ranked AS (
    SELECT *, max(value) OVER (PARTITION BY sensor_id, storm) AS top FROM numbered
)
SELECT sensor_id, min(hour) AS storm_start, max(hour) AS storm_end, count(*) AS wet_readings,
       sum(value) AS rain_mm, max(value) AS peak_mm, min(hour) FILTER (WHERE value = top) AS peak_hour
FROM ranked GROUP BY sensor_id, storm
