-- DuckDB divides decimals in floating point, so ratios are worked out here in whole ten-thousandths.
WITH summaries AS (
    SELECT *, (total_load * 10000)::HUGEINT AS l, (total_breakage * 10000)::HUGEINT AS b
    FROM (${owned_summaries}) WHERE month_year = 22020
), carried AS (
    SELECT report_id, -abs(outstanding_balance) AS previous_month_negative
    FROM ledger
    WHERE trans_by = 'Auto' AND transaction_date <= TIMESTAMP '2020-02-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY transaction_date DESC, transaction_id DESC) = 1
)
SELECT report_id, company_id, upper(company_name) AS company_name, upper(report_name) AS report_name,
       client_ids, upper(client_names) AS client_names, currency, total_cards, total_load,
       (CASE WHEN total_cards = 0 THEN 0
             ELSE sign(l) * sign(total_cards) * ((2 * abs(l) + abs(total_cards)) // (2 * abs(total_cards)))
        END::DECIMAL(25, 0) * 0.0001)::DECIMAL(19, 4) AS avg_load,
       total_breakage,
       (CASE WHEN l = 0 THEN 0 ELSE sign(b) * sign(l) * (10000 * abs(b) // abs(l))
        END::DECIMAL(25, 0) * 0.01)::DECIMAL(8, 2) AS breakage_pct,
       CASE WHEN currency = 'CAD' THEN total_breakage * 0.12 ELSE 0 END::DECIMAL(19, 4) AS vat_tax,
       shared_reissue_count, shared_reissue_total,
       ((total_breakage - shared_reissue_total) * (100 - client_share) * 0.01)::DECIMAL(19, 4) AS net_breakage,
       client_share || ' %' AS share_label, card_fee_deduction, unfunded_card_fee_deduction,
       client_reissue_count, client_reissue_total, additional_adjustments, current_month_breakage,
       previous_month_negative, breakage_owed
FROM summaries LEFT JOIN carried USING (report_id)
