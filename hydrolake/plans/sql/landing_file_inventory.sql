-- needs: parsed_landing
WITH routed AS (
    SELECT file_name, size_bytes, landed_at,
           CASE
               WHEN substr(split_part(file_name, '_', 2), 4, 1) = 'M'
                   THEN 'M' || substr(split_part(file_name, '_', 2), 5, 2)
               ELSE substr(split_part(file_name, '_', 2), 4, 1)
           END AS code
    FROM landing_files
), named AS (
    SELECT *, CASE code
               WHEN 'D' THEN 'evaporation_tank'
               WHEN 'E' THEN 'reservoir' WHEN 'L' THEN 'reservoir'
               WHEN 'M02' THEN 'temperature' WHEN 'M03' THEN 'atmospheric_pressure'
               WHEN 'M04' THEN 'relative_humidity' WHEN 'M05' THEN 'wind_speed'
               WHEN 'M06' THEN 'wind_direction' WHEN 'M07' THEN 'solar_radiation'
               WHEN 'N' THEN 'snowmeter' WHEN 'P' THEN 'pluviometer' WHEN 'R' THEN 'river'
           END AS metric
    FROM routed
), line_stats AS (
    SELECT file_name, count(*) AS lines,
           bool_or(line_no = 0 AND starts_with(text, 'Aviso:')) AS has_notice
    FROM landing_lines GROUP BY file_name
), load_stats AS (
    SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS loaded,
           count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
           min(hour) FILTER (WHERE reason IS NULL) AS first_hour,
           max(hour) FILTER (WHERE reason IS NULL) AS last_hour
    FROM parsed_landing GROUP BY file_name
)
SELECT n.file_name, n.metric, n.size_bytes, n.landed_at, coalesce(l.lines, 0) AS lines,
       coalesce(p.loaded, 0) AS loaded, coalesce(p.rejected, 0) AS rejected,
       coalesce(l.has_notice, false) AS has_notice, p.first_hour, p.last_hour
FROM named n LEFT JOIN line_stats l USING (file_name) LEFT JOIN load_stats p USING (file_name)
