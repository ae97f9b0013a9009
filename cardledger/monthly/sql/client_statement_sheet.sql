WITH details AS (
    SELECT * REPLACE (left(client_names, 254) AS client_names) FROM (${client_statement})
), sheet AS (
    SELECT 1 AS section, 'detail' AS row_kind, * FROM details
    UNION ALL BY NAME
    SELECT 2 AS section, 'blank' AS row_kind
    UNION ALL BY NAME
    SELECT 3 AS section, 'total' AS row_kind, 'Total' AS company_id, currency,
           sum(COLUMNS(['total_cards', 'shared_reissue_count', 'client_reissue_count']))::BIGINT,
           sum(COLUMNS(['total_load', 'total_breakage', 'vat_tax', 'shared_reissue_total', 'net_breakage',
                        'card_fee_deduction', 'unfunded_card_fee_deduction', 'client_reissue_total',
                        'additional_adjustments', 'current_month_breakage', 'previous_month_negative',
                        'breakage_owed']))::DECIMAL(19, 4)
    FROM details GROUP BY currency
)
SELECT row_number() OVER (
           ORDER BY section, company_id, report_id, currency NULLS FIRST,
                    md5(array_to_string(list_transform([
                        client_ids, client_names, currency, total_cards::TEXT, total_load::TEXT, total_breakage::TEXT,
                        vat_tax::TEXT, shared_reissue_count::TEXT, shared_reissue_total::TEXT, net_breakage::TEXT,
                        card_fee_deduction::TEXT, unfunded_card_fee_deduction::TEXT, client_reissue_count::TEXT,
                        client_reissue_total::TEXT, additional_adjustments::TEXT, current_month_breakage::TEXT,
                        previous_month_negative::TEXT, breakage_owed::TEXT
                    ], lambda stated: coalesce(stated, '?')), '|'))
       ) AS row_no,
       * EXCLUDE (section, report_id)
FROM sheet
