SELECT m.report_id, m.month_year, e.transaction_id, -abs(e.outstanding_balance) AS previous_month_negative
FROM (SELECT DISTINCT report_id, month_year FROM report_month) m
LEFT JOIN ledger e
       ON e.report_id = m.report_id AND e.trans_by = 'Auto'
      AND e.transaction_date <= make_date(m.month_year % 10000, m.month_year // 10000, 1)::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY m.report_id, m.month_year ORDER BY e.transaction_date DESC, e.transaction_id DESC
) = 1
