WITH imported AS (
    SELECT DISTINCT client_id, subprogram_id, currency, client_name
    FROM (${daily_records}) WHERE work_date = DATE '2020-04-15'
), grown AS (
    SELECT client_text, subprogram_text, currency, client_name, client_id FROM (${integer_dimension})
    UNION ALL
    SELECT client_id::VARCHAR, subprogram_id::VARCHAR, currency, client_name, client_id
    FROM imported
    WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
      AND client_id || '-' || subprogram_id NOT IN (SELECT d.client_id || '-' || d.subprogram_id FROM client_dim d)
), names AS (
    SELECT client_id, max(client_name) AS client_name FROM imported GROUP BY client_id
)
SELECT client_text AS client_id, subprogram_text AS subprogram_id, currency,
       CASE WHEN n.client_id IS NULL THEN g.client_name ELSE n.client_name END AS client_name
FROM grown g LEFT JOIN names n ON n.client_id = g.client_id
