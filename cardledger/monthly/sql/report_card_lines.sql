SELECT report_id, row_id,
       row_number() OVER (PARTITION BY report_id ORDER BY client_name NULLS FIRST, row_id) AS line_no,
       client_id, client_name, acct_ending, value_load, breakage
FROM (${live_report_clients}) JOIN cards USING (client_id)
WHERE month_year = 22020
