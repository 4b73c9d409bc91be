-- needs: settled
WITH r AS (
    SELECT sensor_id, hour, CAST(value AS DECIMAL(20, 6)) AS v FROM settled
    WHERE metric = 'pluviometer' AND value IS NOT NULL
), durations(dur) AS (VALUES (1), (3), (6), (12), (24), (48)),
starts AS (
    SELECT DISTINCT r.sensor_id, d.dur, date_trunc('hour', r.hour) - k * INTERVAL 1 HOUR AS s
    FROM r, durations d, range(0, 48) AS t(k) WHERE k < d.dur
), sums AS (
    SELECT st.sensor_id, st.dur, st.s, sum(r.v) AS total
    FROM starts st JOIN r ON r.sensor_id = st.sensor_id AND r.hour >= st.s
     AND r.hour < st.s + st.dur * INTERVAL 1 HOUR
    GROUP BY ALL
), ranked AS (
    SELECT *, year(s) AS y, max(total) OVER (PARTITION BY sensor_id, dur, year(s)) AS mx FROM sums
)
SELECT sensor_id, CAST(y AS INTEGER) AS year, CAST(dur AS INTEGER) AS duration_hours,
       CAST(mx AS DOUBLE) AS max_mm, min(s) FILTER (WHERE total = mx) AS window_start
FROM ranked
WHERE (sensor_id, y) IN (SELECT DISTINCT sensor_id, year(hour) FROM r)
GROUP BY sensor_id, y, dur, mx
