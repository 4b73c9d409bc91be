-- needs: readings
SELECT date_trunc('year', hour) AS period, CAST(year(hour) AS INTEGER) AS year,
       avg(value) AS temperature_degc
FROM readings WHERE metric = 'temperature'
GROUP BY ALL
