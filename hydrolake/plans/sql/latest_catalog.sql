-- Each station key's entry of its latest fetch, parsed.
WITH latest_catalog AS (
    SELECT station_key, TRY_CAST(station_key AS BIGINT) AS station_id, fetched_at,
           CASE WHEN json_type(entry, '$.tipoestacion') = 'ARRAY'
                THEN json_extract_string(entry, '$.tipoestacion[0]')
                ELSE substr(json_extract_string(entry, '$.tipoestacion'), 1, 1) END AS type,
           json_extract_string(entry, '$.subsistema') AS subsystem,
           CAST(json_extract(entry, '$.sensores') AS VARCHAR[]) AS sensores,
           CAST(json_extract(entry, '$.nombres') AS VARCHAR[]) AS nombres
    FROM (SELECT DISTINCT fetched_at, station_key, entry FROM sensor_catalog)
    QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY fetched_at DESC) = 1
)
