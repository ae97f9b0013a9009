-- Every card with the greatest currency among its client's dimension rows.
SELECT c.*, (SELECT max(d.currency) FROM (${integer_dimension}) d WHERE d.client_id = c.client_id) AS currency
FROM cards c
