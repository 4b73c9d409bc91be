-- needs: parsed_landing
SELECT file_name, line_no, metric, text, reason
FROM parsed_landing
WHERE reason IS NOT NULL
