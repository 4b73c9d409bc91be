-- needs: sensor_rows
SELECT station_id, position, sensor_id, name FROM sensor_rows WHERE name IS NOT NULL
