-- needs: settled
SELECT sensor_id, CAST(year(hour + INTERVAL 3 MONTH) AS INTEGER) AS hydro_year,
       count(DISTINCT CAST(hour AS DATE)) FILTER (WHERE value > 0) AS snow_days,
       min(CAST(hour AS DATE)) FILTER (WHERE value > 0) AS first_snow_day,
       max(CAST(hour AS DATE)) FILTER (WHERE value > 0) AS last_snow_day,
       max(value) AS max_value
FROM settled WHERE metric = 'snowmeter' AND value IS NOT NULL
GROUP BY ALL
