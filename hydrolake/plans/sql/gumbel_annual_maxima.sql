-- needs: daily_rain
WITH annual AS (
    SELECT sensor_id, year(day) AS y, max(rain_mm) AS x
    FROM daily_rain WHERE rain_mm IS NOT NULL GROUP BY ALL
), fit AS (
    SELECT sensor_id, CAST(count(*) AS INTEGER) AS years, avg(x) AS m,
           stddev_samp(x) * sqrt(6) / pi() AS beta
    FROM annual GROUP BY sensor_id HAVING count(*) >= 2
)
SELECT sensor_id, years, m - 0.5772156649 * beta AS mu, beta,
       m - 0.5772156649 * beta - beta * ln(-ln(1 - 1 / 10.0)) AS rl_10,
       m - 0.5772156649 * beta - beta * ln(-ln(1 - 1 / 100.0)) AS rl_100
FROM fit
