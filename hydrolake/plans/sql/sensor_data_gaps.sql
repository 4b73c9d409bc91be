-- needs: settled
WITH h AS (
    SELECT DISTINCT metric, sensor_id, date_trunc('hour', hour) AS h
    FROM settled WHERE value IS NOT NULL
), n AS (
    SELECT *, lead(h) OVER (PARTITION BY metric, sensor_id ORDER BY h) AS next_h FROM h
)
SELECT metric, sensor_id, h + INTERVAL 1 HOUR AS gap_start, next_h - INTERVAL 1 HOUR AS gap_end,
       CAST(epoch(next_h - h) / 3600 - 1 AS BIGINT) AS missing_hours
FROM n WHERE epoch(next_h - h) / 3600 - 1 >= 24
