-- needs: settled
SELECT metric, sensor_id, year, max(value) AS max_value,
       min(hour) FILTER (WHERE value = mx) AS max_hour, min(value) AS min_value,
       min(hour) FILTER (WHERE value = mn) AS min_hour
FROM (SELECT *, max(value) OVER g AS mx, min(value) OVER g AS mn
      FROM settled WHERE value IS NOT NULL AND metric <> 'wind_direction'
      WINDOW g AS (PARTITION BY metric, sensor_id, year))
GROUP BY metric, sensor_id, year
