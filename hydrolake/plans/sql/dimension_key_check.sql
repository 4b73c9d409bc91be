-- needs: sensor_rows
SELECT 'stations' AS table_name,
       coalesce(CAST(station_id AS VARCHAR), '') || '|' || coalesce(name, '') AS key_text,
       count(*) AS occurrences
FROM station_sheet GROUP BY station_id, name
HAVING count(*) > 1 OR station_id IS NULL OR name IS NULL
UNION ALL
SELECT 'sensors', coalesce(sensor_id, ''), count(*)
FROM sensor_rows WHERE name IS NOT NULL GROUP BY sensor_id
HAVING count(*) > 1 OR sensor_id IS NULL
