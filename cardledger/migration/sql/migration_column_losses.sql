WITH exported AS (
    SELECT * FROM (SELECT export_line, COLUMNS(* EXCLUDE export_line)::VARCHAR FROM legacy_orders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE export_line)))
)
SELECT column_name,
       CASE column_name
           WHEN 'order_no' THEN 'decimal(20,0)' WHEN 'card_count' THEN 'bigint' WHEN 'order_amount' THEN 'decimal(38,2)'
           WHEN 'fee_rate' THEN 'double' WHEN 'ordered_at' THEN 'timestamp_ntz' WHEN 'ship_date' THEN 'date'
           WHEN 'is_rush' THEN 'boolean' WHEN 'options_json' THEN 'variant' ELSE 'string'
       END AS target_type,
       count(text) FILTER (
           NOT (column_name = 'ship_date' AND trim(text, ' ') = '0000-00-00')
           AND NOT (column_name = 'ordered_at' AND regexp_full_match(text, ' *0000-00-00 00:00:00(\.0+)? *'))
       ) AS exported_values,
       count(*) FILTER (list_contains(string_split(errors, ','), column_name)) AS flagged_values,
       min(export_line) FILTER (list_contains(string_split(errors, ','), column_name)) AS first_flagged_at
FROM exported JOIN (${legacy_table_migration}) USING (export_line)
GROUP BY column_name
