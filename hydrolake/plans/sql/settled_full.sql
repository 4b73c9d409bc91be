-- needs: parsed_landing
-- One reading per (metric, sensor_id, hour): the one written last.
WITH settled_full AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY metric, sensor_id, hour
                   ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
        FROM parsed_landing WHERE reason IS NULL) WHERE rn = 1
)
