-- needs: readings
SELECT metric, station_id, hour, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY ALL HAVING count(*) > 1
