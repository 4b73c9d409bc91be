-- needs: settled
WITH limits(metric, lo, hi) AS (
    VALUES ('temperature', -40, 60), ('atmospheric_pressure', 850, 1100), ('relative_humidity', 0, 100),
           ('wind_speed', 0, 250), ('wind_direction', 0, 360), ('solar_radiation', 0, 1500),
           ('pluviometer', 0, 200), ('snowmeter', 0, 1000), ('river', 0, 50), ('reservoir', 0, 3000),
           ('evaporation_tank', 0, 500)
), steps AS (
    SELECT metric, sensor_id, hour,
           CASE WHEN lag(hour) OVER w = hour - INTERVAL 1 HOUR AND lag(value) OVER w = value
                THEN 0 ELSE 1 END AS step
    FROM settled
    WHERE metric IN ('temperature', 'atmospheric_pressure', 'relative_humidity', 'wind_speed',
                     'river', 'reservoir')
      AND value IS NOT NULL AND minute(hour) = 0 AND second(hour) = 0
    WINDOW w AS (PARTITION BY metric, sensor_id ORDER BY hour)
), runs AS (
    SELECT *, sum(step) OVER (PARTITION BY metric, sensor_id ORDER BY hour) AS run FROM steps
), stuck AS (
    SELECT metric, sensor_id, hour FROM runs
    QUALIFY count(*) OVER (PARTITION BY metric, sensor_id, run) >= 24
), judged AS (
    SELECT s.metric, s.sensor_id, s.hour, s.station_id, s.value AS observed,
           CASE WHEN s.volume_hm3 BETWEEN 0 AND 10000 THEN s.volume_hm3 END AS volume_hm3,
           CASE WHEN s.value IS NULL THEN 'missing'
                WHEN s.value NOT BETWEEN l.lo AND l.hi THEN 'out_of_range'
                WHEN k.hour IS NOT NULL THEN 'stuck' ELSE 'good' END AS status
    FROM settled s JOIN limits l USING (metric)
    LEFT JOIN stuck k ON k.metric = s.metric AND k.hour = s.hour AND k.sensor_id IS NOT DISTINCT FROM s.sensor_id
), known AS (
    SELECT metric, sensor_id, station_id, hour AS h1, observed AS v1,
           lead(hour) OVER w AS h2, lead(observed) OVER w AS v2
    FROM judged
    WHERE status = 'good' AND minute(hour) = 0 AND second(hour) = 0
      AND metric IN ('temperature', 'atmospheric_pressure', 'relative_humidity', 'river', 'reservoir')
    WINDOW w AS (PARTITION BY metric, sensor_id ORDER BY hour)
), gaps AS (
    SELECT *, CAST(epoch(h2 - h1) / 3600 AS BIGINT) AS gap FROM known WHERE h2 IS NOT NULL
), fills AS (
    SELECT metric, sensor_id, station_id, h1 + i * INTERVAL 1 HOUR AS hour, v1 + (v2 - v1) * i / gap AS value
    FROM gaps, range(1, 4) AS t(i)
    WHERE gap BETWEEN 2 AND 4 AND i < gap
)
SELECT coalesce(j.metric, f.metric) AS metric, coalesce(j.sensor_id, f.sensor_id) AS sensor_id,
       coalesce(j.hour, f.hour) AS hour, CASE WHEN j.hour IS NULL THEN f.station_id ELSE j.station_id END AS station_id,
       j.observed, CASE WHEN f.hour IS NOT NULL THEN f.value WHEN j.status = 'good' THEN j.observed END AS value,
       j.volume_hm3, CASE WHEN f.hour IS NOT NULL THEN 'filled' ELSE j.status END AS status
FROM judged j FULL JOIN fills f
  ON f.metric = j.metric AND f.hour = j.hour AND f.sensor_id IS NOT DISTINCT FROM j.sensor_id
