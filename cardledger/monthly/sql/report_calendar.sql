WITH runs AS (
    SELECT transaction_id, date_trunc('month', coalesce(transaction_date, DATE '2020-04-15'))::DATE AS run_month
    FROM ledger
)
SELECT transaction_id, (run_month - INTERVAL 2 MONTH)::DATE AS period_start,
       run_month - INTERVAL 1 MONTH - INTERVAL 1 SECOND AS period_end,
       strftime(period_start, '%m%Y')::INT AS month_year, run_month + 2 AS sweep_date,
       strftime(period_start, '%Y %B_') || strftime(sweep_date, '%Y%m%d') AS report_label,
       strftime(period_start, '%B%Y') AS folder_label
FROM runs
