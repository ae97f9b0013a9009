WITH numbers AS (${conform_numbers})
SELECT export_line, 'primary_key_null' AS violation, NULL::BIGINT AS rows_sharing FROM numbers WHERE order_no IS NULL
UNION ALL
SELECT export_line, 'primary_key_repeated', count(*) OVER (PARTITION BY order_no) AS sharing
FROM numbers WHERE order_no IS NOT NULL QUALIFY sharing > 1
UNION ALL
SELECT export_line, 'unique_repeated', count(*) OVER (PARTITION BY order_guid) AS sharing
FROM legacy_orders WHERE order_guid IS NOT NULL QUALIFY sharing > 1
UNION ALL
SELECT export_line, 'not_null', NULL FROM legacy_orders WHERE company_id IS NULL
