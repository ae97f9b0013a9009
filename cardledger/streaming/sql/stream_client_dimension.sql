WITH dimension AS (${integer_dimension}), grown AS (
    SELECT client_text, subprogram_text, currency, client_name, client_id FROM dimension
    UNION ALL
    SELECT client_id::VARCHAR, subprogram_id::VARCHAR, currency, client_name, client_id
    FROM feed_detail ANTI JOIN dimension USING (client_id, subprogram_id)
    WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, subprogram_id ORDER BY detail_id) = 1
), names AS (
    SELECT client_id, client_name FROM feed_detail
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY detail_id DESC) = 1
)
SELECT client_text AS client_id, subprogram_text AS subprogram_id, currency,
       CASE WHEN n.client_id IS NULL THEN g.client_name ELSE n.client_name END AS client_name
FROM grown g LEFT JOIN names n ON n.client_id = g.client_id
