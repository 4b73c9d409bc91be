-- Validity intervals of catalog sensors across fetches (gaps and islands).
WITH fetches AS (
    SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS fetch_no
    FROM (SELECT DISTINCT fetched_at FROM sensor_catalog)
), entries AS (
    SELECT DISTINCT fetched_at, TRY_CAST(station_key AS BIGINT) AS station_id,
           CAST(json_extract(entry, '$.sensores') AS VARCHAR[]) AS sensores,
           CAST(json_extract(entry, '$.nombres') AS VARCHAR[]) AS nombres
    FROM (SELECT DISTINCT * FROM sensor_catalog)
), listed AS (
    SELECT fetched_at, station_id, sensores[i] AS sensor_id, nombres[i] AS name, i
    FROM (SELECT *, generate_subscripts(sensores, 1) AS i FROM entries)
), presence AS (
    SELECT l.station_id, l.sensor_id, f.fetch_no, f.fetched_at, arg_min(l.name, l.i) AS name
    FROM listed l JOIN fetches f USING (fetched_at)
    GROUP BY l.station_id, l.sensor_id, f.fetch_no, f.fetched_at
), lagged AS (
    SELECT *, lag(fetch_no) OVER w AS prev_no, lag(name) OVER w AS prev_name
    FROM presence WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY fetch_no)
), marked AS (
    SELECT *, sum(CASE WHEN prev_no = fetch_no - 1 AND prev_name IS NOT DISTINCT FROM name
                       THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station_id, sensor_id ORDER BY fetch_no) AS run
    FROM lagged
), runs AS (
    SELECT station_id, sensor_id, run, min(fetched_at) AS valid_from, max(fetch_no) AS last_no,
           any_value(name) AS name
    FROM marked GROUP BY ALL
)
SELECT r.station_id, r.sensor_id, r.valid_from, r.name, f.fetched_at AS valid_to,
       f.fetched_at IS NULL AS is_current
FROM runs r LEFT JOIN fetches f ON f.fetch_no = r.last_no + 1
