-- needs: settled
WITH limits(metric, lo, hi) AS (
    VALUES ('temperature', -40.0, 60.0), ('atmospheric_pressure', 850.0, 1100.0),
           ('relative_humidity', 0.0, 100.0), ('wind_speed', 0.0, 250.0),
           ('wind_direction', 0.0, 360.0), ('solar_radiation', 0.0, 1500.0),
           ('pluviometer', 0.0, 200.0), ('snowmeter', 0.0, 1000.0), ('river', 0.0, 50.0),
           ('reservoir', 0.0, 3000.0), ('evaporation_tank', 0.0, 500.0)
)
SELECT s.metric, s.sensor_id, s.hour, 'value' AS checked, s.value AS observed
FROM settled s JOIN limits l USING (metric) WHERE s.value < l.lo OR s.value > l.hi
UNION ALL
SELECT metric, sensor_id, hour, 'volume_hm3', volume_hm3 FROM settled
WHERE volume_hm3 < 0 OR volume_hm3 > 10000
UNION ALL
SELECT metric, sensor_id, hour, 'error_pct', error_pct FROM settled
WHERE error_pct < 0 OR error_pct > 100
