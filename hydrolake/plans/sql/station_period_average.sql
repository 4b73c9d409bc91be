-- needs: readings
SELECT date_trunc('year', hour) AS period, CAST(year(hour) AS INTEGER) AS year,
       avg(volume_hm3) AS volume_hm3
FROM readings
WHERE metric = 'reservoir' AND station_id = 7
GROUP BY ALL
