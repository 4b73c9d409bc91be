-- needs: latest_catalog
WITH sensor_rows AS (
    SELECT station_id, CAST(i - 1 AS INTEGER) AS position, sensores[i] AS sensor_id,
           nombres[i] AS name
    FROM (SELECT station_id, sensores, nombres, generate_subscripts(sensores, 1) AS i
          FROM latest_catalog)
)
