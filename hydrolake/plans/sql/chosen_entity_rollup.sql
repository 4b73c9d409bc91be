-- needs: readings
SELECT CAST(date_trunc('month', hour) AS TIMESTAMP) AS period,
       CAST(year(hour) AS INTEGER) AS year, avg(value) AS value
FROM readings
WHERE metric = 'temperature'
  AND station_id IN (SELECT station_id FROM station_sheet WHERE province = 'Valdeoro')
GROUP BY ALL
