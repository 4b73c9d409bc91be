-- Every data line of every loadable landed file, parsed, with the first rule it breaks.
-- Loadable: size_bytes > 0 and the sensor field of the name routes to a metric.
WITH routed_files AS (
    SELECT file_name, landed_at,
           CASE
               WHEN substr(split_part(file_name, '_', 2), 4, 1) = 'M'
                   THEN 'M' || substr(split_part(file_name, '_', 2), 5, 2)
               ELSE substr(split_part(file_name, '_', 2), 4, 1)
           END AS code
    FROM landing_files
    WHERE size_bytes > 0
), loadable_files AS (
    SELECT file_name, landed_at,
           CASE code
               WHEN 'D' THEN 'evaporation_tank'
               WHEN 'E' THEN 'reservoir' WHEN 'L' THEN 'reservoir'
               WHEN 'M02' THEN 'temperature' WHEN 'M03' THEN 'atmospheric_pressure'
               WHEN 'M04' THEN 'relative_humidity' WHEN 'M05' THEN 'wind_speed'
               WHEN 'M06' THEN 'wind_direction' WHEN 'M07' THEN 'solar_radiation'
               WHEN 'N' THEN 'snowmeter' WHEN 'P' THEN 'pluviometer' WHEN 'R' THEN 'river'
           END AS metric
    FROM routed_files
), split_lines AS (
    SELECT l.file_name, l.line_no, f.metric, f.landed_at, l.text,
           string_split(l.text, ';') AS p,
           CASE WHEN f.metric = 'evaporation_tank' THEN 7 ELSE 6 END AS expected_fields,
           CASE WHEN f.metric IN ('snowmeter', 'pluviometer') THEN 4 ELSE 2 END AS year_digits,
           f.metric IN ('snowmeter', 'pluviometer', 'evaporation_tank') AS named
    FROM landing_lines l JOIN loadable_files f ON l.file_name = f.file_name
    WHERE f.metric IS NOT NULL AND l.line_no > 0
), fields AS (
    SELECT *,
           p[1] AS station_text,
           p[4] AS time_text,
           CASE WHEN named THEN p[6] ELSE p[5] END AS value_raw,
           CASE WHEN metric = 'reservoir' THEN p[6] END AS volume_raw,
           CASE WHEN metric = 'evaporation_tank' THEN p[7]
                WHEN NOT named AND metric <> 'reservoir' THEN p[6] END AS error_raw
    FROM split_lines
), tokens AS (
    SELECT *,
           CASE WHEN value_raw IN ('n/d', '') THEN NULL ELSE value_raw END AS value_text,
           CASE WHEN volume_raw IN ('n/d', '') THEN NULL ELSE volume_raw END AS volume_text,
           CASE WHEN error_raw IN ('n/d', '') THEN NULL ELSE error_raw END AS error_text,
           regexp_matches(time_text, '^[0-9]{2}/[0-9]{2}/([0-9]{2}|[0-9]{4}) [0-9]{2}:[0-9]{2}$')
               AND length(split_part(split_part(time_text, ' ', 1), '/', 3)) = year_digits AS time_shape
    FROM fields
), typed AS (
    SELECT *,
           CASE WHEN regexp_matches(station_text, '^[0-9]+$')
                THEN TRY_CAST(station_text AS BIGINT) END AS station_id,
           CASE WHEN time_shape
                 AND CAST(substr(time_text, length(time_text) - 4, 2) AS INT) < 24
                 AND CAST(substr(time_text, length(time_text) - 1, 2) AS INT) < 60
                THEN TRY_CAST(printf('%04d-%s-%s %s:00',
                        CAST(split_part(split_part(time_text, ' ', 1), '/', 3) AS INT)
                            + CASE WHEN year_digits = 2 THEN 2000 ELSE 0 END,
                        substr(time_text, 4, 2), substr(time_text, 1, 2),
                        split_part(time_text, ' ', 2)) AS TIMESTAMP) END AS hour_ts,
           (value_text IS NULL OR regexp_matches(value_text, '^-?[0-9]+(,[0-9]+)?$'))
             AND (volume_text IS NULL OR regexp_matches(volume_text, '^-?[0-9]+(,[0-9]+)?$'))
             AND (error_text IS NULL OR regexp_matches(error_text, '^-?[0-9]+(,[0-9]+)?$'))
               AS numbers_ok
    FROM tokens
), parsed_landing AS (
    SELECT file_name, line_no, metric, station_id,
           CASE WHEN p[2] IN ('n/d', '') THEN NULL ELSE p[2] END AS name,
           CASE WHEN p[3] IN ('n/d', '') THEN NULL ELSE p[3] END AS sensor_id,
           hour_ts AS hour,
           CASE WHEN named AND p[5] NOT IN ('n/d', '') THEN p[5] END AS sensor_name,
           CAST(replace(value_text, ',', '.') AS DOUBLE) AS value,
           CAST(replace(volume_text, ',', '.') AS DOUBLE) AS volume_hm3,
           CAST(replace(error_text, ',', '.') AS DOUBLE) AS error_pct,
           CAST(year(hour_ts) AS INTEGER) AS year,
           text, landed_at,
           CASE WHEN len(p) <> expected_fields THEN 'fields'
                WHEN station_id IS NULL THEN 'station_id'
                WHEN hour_ts IS NULL THEN 'hour'
                WHEN NOT numbers_ok THEN 'number' END AS reason
    FROM typed
)
