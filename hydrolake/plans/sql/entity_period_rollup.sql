-- needs: readings
WITH m AS (
    SELECT CASE metric WHEN 'reservoir' THEN 'volume' ELSE 'temperature' END AS measure,
           station_id, hour, date_trunc('year', hour) AS period,
           CASE metric WHEN 'reservoir' THEN volume_hm3 ELSE value END AS v
    FROM readings WHERE metric IN ('reservoir', 'temperature')
), p AS (
    SELECT m.*, s.province FROM m JOIN station_sheet s USING (station_id)
    WHERE s.province IS NOT NULL
), levels AS (
    SELECT 'station' AS entity_kind, CAST(station_id AS VARCHAR) AS entity, measure, period,
           avg(v) AS value
    FROM m GROUP BY ALL
    UNION ALL
    SELECT 'province', province, measure, period, avg(v) FROM p
    WHERE measure = 'temperature' GROUP BY ALL
    UNION ALL
    SELECT 'basin', 'basin', measure, period, avg(v) FROM m
    WHERE measure = 'temperature' GROUP BY ALL
    UNION ALL
    SELECT 'province', province, measure, period, avg(total) FROM (
        SELECT province, measure, period, hour, sum(v) AS total FROM p
        WHERE measure = 'volume' GROUP BY ALL) GROUP BY ALL
    UNION ALL
    SELECT 'basin', 'basin', measure, period, avg(total) FROM (
        SELECT measure, period, hour, sum(v) AS total FROM m
        WHERE measure = 'volume' GROUP BY ALL) GROUP BY ALL
)
SELECT entity_kind, entity, measure, period, CAST(year(period) AS INTEGER) AS year, value
FROM levels
