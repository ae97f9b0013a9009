SELECT c.row_id, c.month_year, c.breakage, c.currency,
       if(contains(c.address3, '_'), split_part(c.address3, '_', 1), rtrim(c.address3, ' ')) AS order_id,
       f.first_name AS reg_first_name, f.last_name AS reg_last_name, f.address1 AS reg_address1,
       f.address2 AS reg_address2, f.city AS reg_city, f.state_code AS reg_state_code,
       f.postal_code AS reg_postal_code, f.country_code AS reg_country_code
FROM (${cards_with_currency}) c LEFT JOIN (${newest_records}) f USING (proxy_number)
