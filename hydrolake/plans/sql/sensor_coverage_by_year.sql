-- needs: settled
SELECT metric, sensor_id, year, count(DISTINCT date_trunc('hour', hour)) AS hours_with_value,
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END
           AS hours_in_year,
       count(DISTINCT date_trunc('hour', hour))
         / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784.0 ELSE 8760.0 END
           AS coverage
FROM settled WHERE value IS NOT NULL GROUP BY metric, sensor_id, year
