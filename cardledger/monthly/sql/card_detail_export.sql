WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY currency ORDER BY row_id) - 1) // 250000 + 1 AS page_no
    FROM (${cards_with_currency}) WHERE month_year = 22020
), sheets AS (
    SELECT *, 'CARD_DETAIL_' || coalesce(currency, 'null') || if(page_no > 1, '_' || page_no, '') AS sheet_name
    FROM paged
)
SELECT c.row_id, c.sheet_name,
       row_number() OVER (PARTITION BY c.sheet_name ORDER BY c.client_name NULLS FIRST, c.row_id) AS line_no,
       c.client_id, c.client_name, c.acct_ending, c.proxy_number,
       strftime(c.create_date, '%Y/%m/%d ET') AS date_created, c.currency, c.value_load, c.breakage,
       strftime(c.expiration_date, '%Y/%m/%d ET') AS expiration,
       if(contains(c.address3, '_'), split_part(c.address3, '_', 1), rtrim(c.address3, ' ')) AS order_id,
       NULL::VARCHAR AS order_program, NULL::VARCHAR AS order_location,
       c.first_name, c.last_name, c.address1, c.address2, c.city, c.state_code, c.postal_code, c.country_code,
       c.client_key, c.client_unique_id, c.card_comment, c.payment_ref_no,
       f.first_name AS reg_first_name, f.last_name AS reg_last_name, f.address1 AS reg_address1,
       f.address2 AS reg_address2, f.city AS reg_city, f.state_code AS reg_state_code,
       f.postal_code AS reg_postal_code, f.country_code AS reg_country_code
FROM sheets c LEFT JOIN (${newest_records}) f USING (proxy_number)
