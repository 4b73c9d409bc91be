-- needs: settled
WITH pairs AS (
    SELECT t.station_id, t.hour, t.sensor_id AS temperature_sensor,
           h.sensor_id AS humidity_sensor,
           ln(h.value / 100) + 17.62 * t.value / (243.12 + t.value) AS g
    FROM settled t JOIN settled h ON t.station_id = h.station_id AND t.hour = h.hour
    WHERE t.metric = 'temperature' AND t.value IS NOT NULL
      AND h.metric = 'relative_humidity' AND h.value > 0 AND h.value <= 100
)
SELECT station_id, hour, temperature_sensor, humidity_sensor, 243.12 * g / (17.62 - g) AS dew_point
FROM pairs
