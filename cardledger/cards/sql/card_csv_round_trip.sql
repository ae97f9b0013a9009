SELECT row_id, month_year, client_id, client_name, acct_ending, proxy_number, create_date, expiration_date,
       value_load, breakage, address3, client_key, card_comment, last_name, address2, postal_code
FROM cards
