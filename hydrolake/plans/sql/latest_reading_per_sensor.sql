-- needs: settled
SELECT metric, sensor_id, r.station_id, last_hour, r.value, r.volume_hm3, r.error_pct
FROM (
    SELECT metric, sensor_id, max(hour) AS last_hour,
           arg_max({'station_id': station_id, 'value': value, 'volume_hm3': volume_hm3,
                    'error_pct': error_pct}, hour) AS r
    FROM settled WHERE value IS NOT NULL
    GROUP BY metric, sensor_id
)
