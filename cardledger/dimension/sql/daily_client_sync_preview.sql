WITH imported AS (
    SELECT DISTINCT client_id, subprogram_id, currency, client_name
    FROM (${daily_records}) WHERE work_date = DATE '2020-04-15'
), names AS (
    SELECT client_id, max(client_name) AS new_name FROM imported GROUP BY client_id
)
SELECT client_text AS client_id, subprogram_text AS subprogram_id, currency, new_name AS client_name,
       d.client_name AS previous_name, 'renamed' AS change
FROM (${integer_dimension}) d JOIN names USING (client_id)
WHERE d.client_name IS DISTINCT FROM new_name
UNION ALL
SELECT client_id::VARCHAR, subprogram_id::VARCHAR, currency, new_name, NULL, 'added'
FROM imported JOIN names USING (client_id)
WHERE subprogram_id IS NOT NULL
  AND client_id || '-' || subprogram_id NOT IN (SELECT d.client_id || '-' || d.subprogram_id FROM client_dim d)
