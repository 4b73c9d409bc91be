-- needs: readings
SELECT r.station_id, r.name AS reading_name, s.name AS sheet_name, count(*) AS readings,
       trim(regexp_replace(lower(nfc_normalize(r.name)), '\s+', ' ', 'g'))
         = trim(regexp_replace(lower(nfc_normalize(s.name)), '\s+', ' ', 'g')) AS cosmetic
FROM readings r JOIN station_sheet s ON r.station_id = s.station_id
WHERE r.name <> s.name
GROUP BY ALL
