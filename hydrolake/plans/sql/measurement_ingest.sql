-- needs: parsed_landing
SELECT file_name, line_no, metric, station_id, name, sensor_id, hour, sensor_name,
       value, volume_hm3, error_pct, year
FROM parsed_landing
WHERE reason IS NULL
