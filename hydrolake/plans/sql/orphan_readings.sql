-- needs: readings
SELECT metric, station_id, count(*) AS readings, min(hour) AS first_hour, max(hour) AS last_hour
FROM readings
WHERE station_id NOT IN (SELECT station_id FROM station_sheet)
GROUP BY ALL
