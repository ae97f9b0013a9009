WITH sums AS (
    SELECT company_id, currency, month_year,
           sum(greatest(current_month_breakage, 0))::DECIMAL(19, 4) AS invoiced,
           sum(greatest(-current_month_breakage, 0))::DECIMAL(19, 4) AS credited,
           sum(greatest(breakage_owed, 0))::DECIMAL(19, 4) AS paid,
           count(*) - count(breakage_owed) AS unknown_rows
    FROM (${owned_summaries}) GROUP BY company_id, currency, month_year
)
SELECT *, (invoiced - credited - paid)::DECIMAL(19, 4) AS difference FROM sums
