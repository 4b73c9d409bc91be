-- needs: settled_full
SELECT metric, sensor_id, hour, station_id, name, sensor_name, value, volume_hm3,
       error_pct, year, file_name, line_no
FROM settled_full
