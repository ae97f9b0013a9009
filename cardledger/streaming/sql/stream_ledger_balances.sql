SELECT report_id, transaction_id, transaction_date, -abs(outstanding_balance) AS carried_negative,
       count(*) OVER (PARTITION BY report_id) AS auto_entries
FROM ledger
WHERE trans_by = 'Auto' AND report_id IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY transaction_date DESC, transaction_id DESC) = 1
