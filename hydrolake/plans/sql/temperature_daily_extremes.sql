-- needs: settled
SELECT sensor_id, day, min(value) AS t_min, max(value) AS t_max, avg(value) AS t_mean,
       count(*) AS readings, min(hour) FILTER (WHERE value = mx) AS t_max_hour
FROM (SELECT *, CAST(hour AS DATE) AS day,
             max(value) OVER (PARTITION BY sensor_id, CAST(hour AS DATE)) AS mx
      FROM settled WHERE metric = 'temperature' AND value IS NOT NULL)
GROUP BY sensor_id, day
