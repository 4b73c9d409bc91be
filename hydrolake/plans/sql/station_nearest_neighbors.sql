-- needs: stations_typed
WITH s AS (SELECT station_id, x, y FROM stations_typed WHERE x IS NOT NULL AND y IS NOT NULL),
pairs AS (
    SELECT a.station_id, b.station_id AS neighbor_id,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m
    FROM s a JOIN s b ON a.station_id <> b.station_id
)
SELECT station_id, rank, neighbor_id, distance_m FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbor_id)
                   AS INTEGER) AS rank
    FROM pairs) WHERE rank <= 3
