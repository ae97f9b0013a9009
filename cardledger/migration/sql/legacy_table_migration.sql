SELECT export_line, 99 + row_number() OVER (ORDER BY export_line) AS order_key, order_no, order_guid, company_id,
       contact_name, currency, order_status, notes, card_count, order_amount, fee_rate, ordered_at, ship_date, is_rush,
       json_kind NOT IN ('missing', 'malformed') AS has_options, artwork, 0::BIGINT AS retry_count,
       TIMESTAMP '2020-04-15 06:30:00' AS loaded_at,
       trim(array_to_string(list_sort(string_split(
           concat_ws(',', s.errors, n.errors, t.errors, if(json_kind = 'malformed', 'options_json', '')), ','
       )), ','), ',') AS errors
FROM (${conform_strings}) s
JOIN (${conform_numbers}) n USING (export_line)
JOIN (${conform_times_and_flags}) t USING (export_line)
JOIN (${conform_json}) j USING (export_line)
