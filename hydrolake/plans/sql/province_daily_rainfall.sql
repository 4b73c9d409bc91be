-- needs: daily_rain
SELECT s.province, d.day, avg(d.rain_mm) AS rain_mm, count(*) AS gauges
FROM daily_rain d JOIN station_sheet s ON d.station_id = s.station_id
WHERE d.rain_mm IS NOT NULL
GROUP BY ALL
