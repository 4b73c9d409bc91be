-- needs: stations_typed, latest_catalog
WITH cat AS (
    SELECT station_id, arg_max(type, (fetched_at, station_key)) AS type,
           arg_max(subsystem, (fetched_at, station_key)) AS subsystem
    FROM latest_catalog WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT s.station_id, s.name, s.province, s.type_description, s.x, s.y, s.z, c.type, c.subsystem,
       CASE WHEN c.station_id IS NOT NULL THEN {'x': s.x, 'y': s.y} END AS geom_25830,
       CASE WHEN c.station_id IS NOT NULL THEN {'x': s.longitude, 'y': s.latitude} END AS geom_4326
FROM stations_typed s LEFT JOIN cat c ON s.station_id = c.station_id
