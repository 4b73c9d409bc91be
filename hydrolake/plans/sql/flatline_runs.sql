-- needs: settled
WITH s AS (
    SELECT metric, sensor_id, hour, value,
           lag(hour) OVER w AS prev_hour, lag(value) OVER w AS prev_value
    FROM settled
    WHERE metric IN ('temperature', 'atmospheric_pressure', 'relative_humidity', 'wind_speed',
                     'river', 'reservoir')
      AND value IS NOT NULL AND minute(hour) = 0 AND second(hour) = 0
    WINDOW w AS (PARTITION BY metric, sensor_id ORDER BY hour)
), marked AS (
    SELECT *, sum(CASE WHEN prev_hour = hour - INTERVAL 1 HOUR AND prev_value = value
                       THEN 0 ELSE 1 END)
                  OVER (PARTITION BY metric, sensor_id ORDER BY hour) AS run
    FROM s
)
SELECT metric, sensor_id, min(hour) AS run_start, max(hour) AS run_end, count(*) AS hours,
       any_value(value) AS value
FROM marked GROUP BY metric, sensor_id, run HAVING count(*) >= 24
