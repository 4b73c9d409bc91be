-- needs: settled
SELECT station_id, CAST(hour AS DATE) AS day,
       avg(value) FILTER (WHERE metric = 'temperature') AS tmp_mean,
       avg(value) FILTER (WHERE metric = 'atmospheric_pressure') AS ap_mean,
       avg(value) FILTER (WHERE metric = 'relative_humidity') AS rh_mean,
       avg(value) FILTER (WHERE metric = 'wind_speed') AS ws_mean,
       avg(value) FILTER (WHERE metric = 'solar_radiation') AS sr_mean,
       avg(value) FILTER (WHERE metric = 'river') AS rv_mean,
       avg(value) FILTER (WHERE metric = 'reservoir') AS res_level_mean,
       avg(volume_hm3) FILTER (WHERE metric = 'reservoir') AS res_volume_mean,
       avg(value) FILTER (WHERE metric = 'evaporation_tank') AS et_mean,
       sum(value) FILTER (WHERE metric = 'pluviometer') AS pr_sum,
       max(value) FILTER (WHERE metric = 'snowmeter') AS sn_max
FROM settled GROUP BY ALL
