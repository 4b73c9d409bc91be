-- needs: readings
WITH hourly AS (
    SELECT s.province, r.hour, sum(r.volume_hm3) AS total
    FROM readings r JOIN station_sheet s ON r.station_id = s.station_id
    WHERE r.metric = 'reservoir' AND s.province IS NOT NULL
    GROUP BY ALL
), monthly AS (
    SELECT province, date_trunc('month', hour) AS period, avg(total) AS volume_hm3
    FROM hourly GROUP BY ALL
)
SELECT a.province, a.period, CAST(year(a.period) AS INTEGER) AS year, a.volume_hm3,
       b.volume_hm3 AS previous_year_hm3, a.volume_hm3 - b.volume_hm3 AS change_hm3
FROM monthly a LEFT JOIN monthly b
  ON a.province = b.province AND b.period = a.period - INTERVAL 1 YEAR
