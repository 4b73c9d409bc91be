-- needs: settled
WITH d AS (
    SELECT sensor_id, CAST(hour AS DATE) AS day, max(hour) AS end_hour,
           arg_max(volume_hm3, hour) AS end_volume
    FROM settled WHERE metric = 'reservoir' AND volume_hm3 IS NOT NULL
    GROUP BY ALL
)
SELECT a.sensor_id, a.day, a.end_hour, a.end_volume, a.end_volume - b.end_volume AS change
FROM d a LEFT JOIN d b ON a.sensor_id = b.sensor_id AND b.day = a.day - 1
