WITH entries AS (
    SELECT client_id, currency, date_trunc('month', txn_time) AS entry_month, amount,
           CASE WHEN kind = 'load' THEN 'loads' WHEN kind IN ('purchase', 'refund') THEN 'spending'
                WHEN kind = 'fee' THEN 'fees' ELSE 'other' END AS heading
    FROM (SELECT DISTINCT * FROM card_transactions) JOIN card_accounts USING (card_id)
    WHERE txn_time < TIMESTAMP '2020-04-16'
    UNION ALL
    SELECT client_id, currency, date_trunc('month', sweep_date), -breakage, 'swept'
    FROM (${card_breakage_derivation}) WHERE breakage > 0
), months AS (
    SELECT client_id, currency,
           unnest(generate_series(min(entry_month), TIMESTAMP '2020-04-01', INTERVAL 1 MONTH)) AS own_month
    FROM entries GROUP BY client_id, currency
)
SELECT m.client_id, m.currency, (month(own_month) * 10000 + year(own_month))::INT AS month_year,
       coalesce(sum(amount) FILTER (entry_month < own_month), 0)::DECIMAL(19, 4) AS opening_balance,
       coalesce(sum(amount) FILTER (entry_month = own_month AND heading = 'loads'), 0)::DECIMAL(19, 4) AS loads,
       coalesce(sum(amount) FILTER (entry_month = own_month AND heading = 'spending'), 0)::DECIMAL(19, 4) AS spending,
       coalesce(sum(amount) FILTER (entry_month = own_month AND heading = 'fees'), 0)::DECIMAL(19, 4) AS fees,
       coalesce(sum(amount) FILTER (entry_month = own_month AND heading = 'other'), 0)::DECIMAL(19, 4) AS other_movements,
       coalesce(-sum(amount) FILTER (entry_month = own_month AND heading = 'swept'), 0)::DECIMAL(19, 4) AS swept,
       coalesce(sum(amount), 0)::DECIMAL(19, 4) AS closing_balance
FROM months m
JOIN entries e ON e.client_id IS NOT DISTINCT FROM m.client_id AND e.currency IS NOT DISTINCT FROM m.currency
              AND entry_month <= own_month
GROUP BY m.client_id, m.currency, own_month
