-- needs: readings
SELECT metric, sensor_id, CAST(date_trunc('month', hour) AS DATE) AS month,
       count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT hour) AS hours, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM readings GROUP BY ALL
