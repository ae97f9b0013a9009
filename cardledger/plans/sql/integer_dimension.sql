-- The client dimension with its text ids as integers; null where they are none.
SELECT CASE WHEN regexp_full_match(client_id, ' *[+-]?[0-9]+ *') THEN try_cast(client_id AS BIGINT) END AS client_id,
       CASE WHEN regexp_full_match(subprogram_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(subprogram_id AS BIGINT) END AS subprogram_id,
       currency, client_name, d.client_id AS client_text, d.subprogram_id AS subprogram_text
FROM client_dim d
