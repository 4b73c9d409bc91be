-- needs: settled
SELECT sensor_id, CAST(month(hour) AS INTEGER) AS month, CAST(hour(hour) AS INTEGER) AS hour_of_day,
       count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std
FROM settled WHERE metric = 'temperature' AND value IS NOT NULL
GROUP BY ALL
