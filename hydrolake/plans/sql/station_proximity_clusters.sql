-- needs: stations_typed
WITH RECURSIVE s AS (
    SELECT station_id, x, y FROM stations_typed WHERE x IS NOT NULL AND y IS NOT NULL
), links AS (
    SELECT a.station_id AS a, b.station_id AS b FROM s a JOIN s b
      ON a.station_id <> b.station_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 5000
), reach(a, b) AS (
    SELECT station_id, station_id FROM s
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS station_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
