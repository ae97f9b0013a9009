SELECT c.row_id, f.detail_id, f.work_date,
       f.first_name AS reg_first_name, f.last_name AS reg_last_name, f.address1 AS reg_address1,
       f.address2 AS reg_address2, f.city AS reg_city, f.state_code AS reg_state_code,
       f.postal_code AS reg_postal_code, f.country_code AS reg_country_code
FROM cards c
LEFT JOIN (SELECT *, work_of_date::DATE AS work_date FROM feed_detail JOIN feed_header USING (header_id)) f
       ON f.proxy_number = c.proxy_number AND f.work_date <= c.expiration_date::DATE
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY f.detail_id DESC) = 1
