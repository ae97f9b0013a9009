WITH filled_facts AS (
    SELECT * FROM program_month
    UNION ALL
    SELECT * EXCLUDE (origin) FROM (${program_facts_backfill}) WHERE origin <> 'stored'
), filled_summaries AS (
    SELECT * FROM report_month
    UNION ALL BY NAME
    SELECT * FROM (${report_summaries_backfill})
), outputs AS (
    -- These two names hide the unfilled tables from the sheets' statements.
    WITH program_month AS (SELECT * FROM filled_facts), report_month AS (SELECT * FROM filled_summaries)
    SELECT 1 AS place, sheet_name AS output_name, count(*) AS row_count, sum(breakage) AS amount
    FROM (${card_detail_export}) GROUP BY sheet_name
    UNION ALL
    SELECT 2, 'All_Client_IDs', count(*), sum(net_breakage) FILTER (client_id <> 'Total') FROM (${program_sheet})
    UNION ALL
    SELECT 3, 'Client_Breakage', count(*), sum(total_breakage) FILTER (row_kind = 'detail')
    FROM (${client_statement_sheet})
    UNION ALL
    SELECT 4, 'Payments', count(*), sum(breakage_owed) FROM (${payments_sheet})
    UNION ALL
    SELECT 5, 'Payables', count(*), sum(purchases) FROM (${payables_export})
)
SELECT (row_number() OVER (ORDER BY place, output_name))::INT AS output_no, output_name, row_count,
       coalesce(amount, 0)::DECIMAL(19, 4) AS amount
FROM outputs
