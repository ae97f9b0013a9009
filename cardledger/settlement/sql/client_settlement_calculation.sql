WITH listed AS (
    ${live_report_clients}
), expired AS (
    SELECT report_id, count(*) AS cards, count(*) FILTER (value_load > 0) AS funded,
           sum(value_load) AS loads, sum(breakage) AS breakage
    FROM listed JOIN cards USING (client_id) WHERE month_year = 22020 GROUP BY report_id
), reissued AS (
    SELECT report_id,
           count(*) FILTER (cost_bearer = 'shared') AS shared_count, sum(amount) FILTER (cost_bearer = 'shared') AS shared_total,
           count(*) FILTER (cost_bearer = 'client') AS own_count, sum(amount) FILTER (cost_bearer = 'client') AS own_total
    FROM listed JOIN card_accounts USING (client_id) JOIN card_reissues USING (card_id)
    WHERE date_trunc('month', reissue_date) = DATE '2020-02-01' GROUP BY report_id
), priced AS (
    SELECT report_id, max(currency) AS currency FROM listed JOIN (${integer_dimension}) USING (client_id) GROUP BY report_id
), rates AS (
    SELECT * FROM report_fees WHERE valid_from <= TIMESTAMP '2020-02-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY valid_from DESC, fee_id DESC) = 1
), adjusted AS (
    SELECT report_id, sum(amount) AS adjustments FROM report_adjustments WHERE month_year = 22020 GROUP BY report_id
), carried AS (
    SELECT report_id, -abs(outstanding_balance) AS debt
    FROM ledger
    WHERE trans_by = 'Auto' AND transaction_date <= TIMESTAMP '2020-02-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY transaction_date DESC, transaction_id DESC) = 1
)
SELECT report_id, 22020 AS month_year, currency, coalesce(cards, 0) AS total_cards,
       coalesce(loads, 0)::DECIMAL(19, 4) AS total_load, coalesce(breakage, 0)::DECIMAL(19, 4) AS total_breakage,
       coalesce(shared_count, 0) AS shared_reissue_count, coalesce(shared_total, 0)::DECIMAL(19, 4) AS shared_reissue_total,
       coalesce(own_count, 0) AS client_reissue_count, coalesce(own_total, 0)::DECIMAL(19, 4) AS client_reissue_total,
       coalesce(funded * card_fee, 0)::DECIMAL(19, 4) AS card_fee_deduction,
       coalesce((cards - funded) * unfunded_card_fee, 0)::DECIMAL(19, 4) AS unfunded_card_fee_deduction,
       coalesce(adjustments, 0)::DECIMAL(19, 4) AS additional_adjustments,
       (((total_breakage - shared_reissue_total) * client_share * 0.01)::DECIMAL(19, 4) - card_fee_deduction
        - unfunded_card_fee_deduction - client_reissue_total - additional_adjustments)::DECIMAL(19, 4)
           AS current_month_breakage,
       coalesce(debt, 0)::DECIMAL(19, 4) AS previous_month_negative,
       (current_month_breakage + previous_month_negative)::DECIMAL(19, 4) AS breakage_owed
FROM report_defs
LEFT JOIN expired USING (report_id) LEFT JOIN reissued USING (report_id) LEFT JOIN priced USING (report_id)
LEFT JOIN rates USING (report_id) LEFT JOIN adjusted USING (report_id) LEFT JOIN carried USING (report_id)
WHERE is_active AND NOT is_deleted
