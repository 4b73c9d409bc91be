-- needs: parsed_landing
WITH readings AS (
    SELECT * FROM parsed_landing WHERE reason IS NULL
)
