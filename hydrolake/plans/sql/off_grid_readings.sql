-- needs: readings
SELECT file_name, line_no, metric, sensor_id, hour FROM readings WHERE minute(hour) <> 0
