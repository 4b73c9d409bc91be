-- needs: settled
WITH pairs AS (
    SELECT s.station_id,
           CAST(floor((((d.value + 11.25) % 360) + 360) % 360 / 22.5) AS INTEGER) AS sector,
           CASE WHEN s.value < 5 THEN 0 WHEN s.value < 15 THEN 1 WHEN s.value < 30 THEN 2
                ELSE 3 END AS speed_class
    FROM settled s JOIN settled d ON s.station_id = d.station_id AND s.hour = d.hour
    WHERE s.metric = 'wind_speed' AND s.value IS NOT NULL
      AND d.metric = 'wind_direction' AND d.value IS NOT NULL
), c AS (SELECT station_id, sector, speed_class, count(*) AS pairs FROM pairs GROUP BY ALL)
SELECT station_id, sector, speed_class, pairs,
       pairs / sum(pairs) OVER (PARTITION BY station_id) AS share
FROM c
