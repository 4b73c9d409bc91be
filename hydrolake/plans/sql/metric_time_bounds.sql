-- needs: readings
WITH metrics(metric) AS (
    VALUES ('evaporation_tank'), ('reservoir'), ('temperature'), ('atmospheric_pressure'),
           ('relative_humidity'), ('wind_speed'), ('wind_direction'), ('solar_radiation'),
           ('snowmeter'), ('pluviometer'), ('river')
), b AS (
    SELECT m.metric, min(r.hour) AS min_hour, max(r.hour) AS max_hour
    FROM metrics m LEFT JOIN readings r ON r.metric = m.metric GROUP BY m.metric
)
SELECT metric, min_hour, max_hour, (SELECT min(min_hour) FROM b) AS span_min,
       (SELECT max(max_hour) FROM b) AS span_max
FROM b
