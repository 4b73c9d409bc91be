-- needs: settled
SELECT sensor_id, CAST(hour AS DATE) AS day, sum(value) AS energy_wh_m2,
       count(*) AS hours_reported, max(value) AS peak_wm2
FROM settled WHERE metric = 'solar_radiation' AND value IS NOT NULL
GROUP BY ALL
