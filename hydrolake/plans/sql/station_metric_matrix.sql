-- needs: readings
SELECT s.station_id, s.name,
       count(r.metric) FILTER (WHERE r.metric = 'evaporation_tank') AS evaporation_tank,
       count(r.metric) FILTER (WHERE r.metric = 'reservoir') AS reservoir,
       count(r.metric) FILTER (WHERE r.metric = 'temperature') AS temperature,
       count(r.metric) FILTER (WHERE r.metric = 'atmospheric_pressure') AS atmospheric_pressure,
       count(r.metric) FILTER (WHERE r.metric = 'relative_humidity') AS relative_humidity,
       count(r.metric) FILTER (WHERE r.metric = 'wind_speed') AS wind_speed,
       count(r.metric) FILTER (WHERE r.metric = 'wind_direction') AS wind_direction,
       count(r.metric) FILTER (WHERE r.metric = 'solar_radiation') AS solar_radiation,
       count(r.metric) FILTER (WHERE r.metric = 'snowmeter') AS snowmeter,
       count(r.metric) FILTER (WHERE r.metric = 'pluviometer') AS pluviometer,
       count(r.metric) FILTER (WHERE r.metric = 'river') AS river,
       count(r.metric) AS total
FROM station_sheet s LEFT JOIN readings r ON r.station_id = s.station_id
GROUP BY s.station_id, s.name
