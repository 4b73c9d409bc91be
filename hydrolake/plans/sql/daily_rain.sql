-- needs: settled
WITH daily_rain AS (
    SELECT sensor_id, CAST(hour AS DATE) AS day, min(station_id) AS station_id,
           sum(value) AS rain_mm, count(value) AS hours_reported
    FROM settled WHERE metric = 'pluviometer'
    GROUP BY ALL
)
