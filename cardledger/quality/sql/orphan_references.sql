WITH dimension AS (${integer_dimension}), children AS (
    SELECT 'feed_detail' AS child_table, header_id::VARCHAR AS key,
           header_id IN (SELECT header_id FROM feed_header) AS has_parent
    FROM feed_detail
    UNION ALL
    SELECT 'cards', client_id::VARCHAR, client_id IN (SELECT client_id FROM dimension) FROM cards
    UNION ALL
    SELECT 'program_month', client_id || '/' || subprogram_id,
           client_id || '/' || subprogram_id IN (SELECT d.client_id || '/' || d.subprogram_id FROM dimension d)
    FROM program_month
    UNION ALL
    SELECT 'report_month', report_id, report_id IN (SELECT report_id FROM report_defs) FROM report_month
    UNION ALL
    SELECT 'ledger', report_id, report_id IN (SELECT report_id FROM report_defs) FROM ledger
    UNION ALL
    SELECT 'report_defs', company_id, company_id IN (SELECT company_id FROM companies) FROM report_defs
), tables AS (
    SELECT unnest(['feed_detail', 'cards', 'program_month', 'report_month', 'ledger', 'report_defs']) AS child_table
)
SELECT t.child_table, count(c.child_table) AS child_rows, count(c.child_table) - count(key) AS null_key_rows,
       count(key) FILTER (has_parent IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (has_parent IS NOT TRUE) AS orphan_keys
FROM tables t LEFT JOIN children c ON c.child_table = t.child_table
GROUP BY t.child_table
