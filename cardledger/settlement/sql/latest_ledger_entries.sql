WITH latest AS (
    SELECT * FROM ledger
    WHERE report_id IS NOT NULL
    QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY report_id)
)
SELECT *, count(*) OVER report AS tied_entries, transaction_id = max(transaction_id) OVER report AS is_last
FROM latest
WINDOW report AS (PARTITION BY report_id)
