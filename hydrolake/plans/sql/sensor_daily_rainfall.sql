-- needs: daily_rain
SELECT sensor_id, day, station_id, rain_mm, hours_reported FROM daily_rain
