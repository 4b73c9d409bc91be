-- needs: settled
SELECT * FROM (
    SELECT s.province, r.year,
           CAST(row_number() OVER (PARTITION BY s.province, r.year
                                   ORDER BY r.value DESC, r.hour, r.sensor_id) AS INTEGER) AS rank,
           r.sensor_id, r.station_id, r.hour, r.value
    FROM settled r JOIN station_sheet s ON r.station_id = s.station_id
    WHERE r.metric = 'pluviometer' AND r.value IS NOT NULL
) WHERE rank <= 10
