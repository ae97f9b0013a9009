SELECT proxy_number, detail_id, header_id,
       first_name, last_name, address1, address2, city, state_code, postal_code, country_code
FROM (${newest_records})
