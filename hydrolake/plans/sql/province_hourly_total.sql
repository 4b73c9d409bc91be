-- needs: readings
SELECT r.hour, sum(r.volume_hm3) AS volume_hm3
FROM readings r
WHERE r.metric = 'reservoir'
  AND r.station_id IN (SELECT station_id FROM station_sheet WHERE province = 'Valdeoro')
GROUP BY r.hour
