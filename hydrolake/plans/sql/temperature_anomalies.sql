-- needs: settled
WITH t AS (SELECT * FROM settled WHERE metric = 'temperature' AND value IS NOT NULL),
cell AS (
    SELECT sensor_id, month(hour) AS m, hour(hour) AS h, avg(value) AS mean,
           stddev_samp(value) AS std
    FROM t GROUP BY ALL
)
SELECT t.sensor_id, t.hour, t.value, t.value - c.mean AS anomaly,
       CASE WHEN c.std <> 0 THEN (t.value - c.mean) / c.std END AS z
FROM t JOIN cell c ON t.sensor_id = c.sensor_id AND month(t.hour) = c.m AND hour(t.hour) = c.h
