-- needs: readings
SELECT metric, sensor_id, CAST(date_trunc('month', hour) AS DATE) AS month,
       count(*) AS readings, count(*) FILTER (WHERE error_pct IS NULL) AS error_null,
       count(*) FILTER (WHERE error_pct > 0) AS error_positive, avg(error_pct) AS mean_error
FROM readings
WHERE metric IN ('evaporation_tank', 'temperature', 'atmospheric_pressure', 'relative_humidity',
                 'wind_speed', 'wind_direction', 'solar_radiation', 'river')
GROUP BY ALL
