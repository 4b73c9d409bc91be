-- needs: settled
WITH r AS (
    SELECT sensor_id, value,
           CAST(year(hour + INTERVAL 3 MONTH) AS INTEGER) AS hydro_year
    FROM settled WHERE metric = 'pluviometer' AND value IS NOT NULL
)
SELECT sensor_id, hydro_year, sum(value) AS rain_mm, count(*) AS hours_reported,
       CASE WHEN (hydro_year % 4 = 0 AND hydro_year % 100 <> 0) OR hydro_year % 400 = 0
            THEN 8784 ELSE 8760 END AS hours_in_year,
       count(*) / CASE WHEN (hydro_year % 4 = 0 AND hydro_year % 100 <> 0) OR hydro_year % 400 = 0
            THEN 8784.0 ELSE 8760.0 END AS completeness
FROM r GROUP BY sensor_id, hydro_year
