-- needs: sensor_rows, readings
WITH routed AS (
    SELECT station_id, sensor_id,
           CASE
               WHEN substr(sensor_id, 4, 1) = 'D' THEN 'evaporation_tank'
               WHEN substr(sensor_id, 4, 1) IN ('E', 'L') THEN 'reservoir'
               WHEN substr(sensor_id, 4, 3) = 'M02' THEN 'temperature'
               WHEN substr(sensor_id, 4, 3) = 'M03' THEN 'atmospheric_pressure'
               WHEN substr(sensor_id, 4, 3) = 'M04' THEN 'relative_humidity'
               WHEN substr(sensor_id, 4, 3) = 'M05' THEN 'wind_speed'
               WHEN substr(sensor_id, 4, 3) = 'M06' THEN 'wind_direction'
               WHEN substr(sensor_id, 4, 3) = 'M07' THEN 'solar_radiation'
               WHEN substr(sensor_id, 4, 1) = 'N' THEN 'snowmeter'
               WHEN substr(sensor_id, 4, 1) = 'P' THEN 'pluviometer'
               WHEN substr(sensor_id, 4, 1) = 'R' THEN 'river'
           END AS metric
    FROM sensor_rows WHERE name IS NOT NULL
)
SELECT station_id, sensor_id, metric FROM routed
WHERE metric IS NOT NULL
  AND sensor_id NOT IN (SELECT sensor_id FROM readings WHERE sensor_id IS NOT NULL)
