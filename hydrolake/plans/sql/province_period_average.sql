-- needs: readings
WITH hourly AS (
    SELECT r.hour, sum(r.volume_hm3) AS total
    FROM readings r JOIN station_sheet s ON r.station_id = s.station_id
    WHERE r.metric = 'reservoir' AND s.province = 'Valdeoro'
    GROUP BY r.hour
)
SELECT date_trunc('year', hour) AS period, CAST(year(hour) AS INTEGER) AS year,
       avg(total) AS volume_hm3
FROM hourly GROUP BY ALL
