-- needs: sensor_rows
WITH sensors AS (
    SELECT station_id, sensor_id FROM sensor_rows
    WHERE name IS NOT NULL AND station_id IN (SELECT station_id FROM station_sheet)
), requests AS (
    SELECT station_id, sensor_id, y
    FROM sensors, (VALUES (2012), (2014), (2016), (2018), (2020), (2022)) AS w(y)
), named AS (
    SELECT station_id, sensor_id,
           make_timestamp(y, 1, 1, 0, 0, 0) AS window_start,
           make_timestamp(y + 1, 12, 31, 23, 0, 0) AS window_end,
           CAST(station_id AS VARCHAR) || '_' || sensor_id || '_01-01-' || CAST(y AS VARCHAR)
               || '_31-12-' || CAST(y + 1 AS VARCHAR) || '.csv' AS file_name
    FROM requests
)
SELECT n.*, CASE WHEN f.file_name IS NULL THEN 'missing' ELSE 'empty' END AS status
FROM named n LEFT JOIN landing_files f USING (file_name)
WHERE f.file_name IS NULL OR f.size_bytes = 0
