-- needs: latest_catalog
WITH cat AS (
    SELECT station_id, arg_max(len(sensores), (fetched_at, station_key)) AS sensors
    FROM latest_catalog WHERE station_id IS NOT NULL GROUP BY station_id
), sheet AS (SELECT DISTINCT station_id FROM station_sheet)
SELECT coalesce(s.station_id, c.station_id) AS station_id, s.station_id IS NOT NULL AS in_sheet,
       c.station_id IS NOT NULL AS in_catalog, CAST(c.sensors AS INTEGER) AS sensors
FROM sheet s FULL JOIN cat c ON s.station_id = c.station_id
WHERE s.station_id IS NULL OR c.station_id IS NULL
