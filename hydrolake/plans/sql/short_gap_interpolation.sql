-- needs: settled
WITH k AS (
    SELECT metric, sensor_id, hour AS h1, value AS v1,
           lead(hour) OVER w AS h2, lead(value) OVER w AS v2
    FROM settled
    WHERE metric IN ('temperature', 'atmospheric_pressure', 'relative_humidity', 'river',
                     'reservoir')
      AND value IS NOT NULL AND minute(hour) = 0 AND second(hour) = 0
    WINDOW w AS (PARTITION BY metric, sensor_id ORDER BY hour)
), g AS (
    SELECT *, CAST(epoch(h2 - h1) / 3600 AS BIGINT) AS gap FROM k WHERE h2 IS NOT NULL
)
SELECT metric, sensor_id, h1 + i * INTERVAL 1 HOUR AS hour,
       v1 + (v2 - v1) * i / gap AS value
FROM g, range(1, 4) AS t(i)
WHERE gap BETWEEN 2 AND 4 AND i < gap
