-- needs: readings
SELECT DISTINCT metric, station_id, name, sensor_id, hour, sensor_name, value, volume_hm3,
       error_pct, year
FROM readings
