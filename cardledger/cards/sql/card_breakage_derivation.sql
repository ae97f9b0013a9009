WITH swept AS (
    SELECT *, (date_trunc('month', expiration_date) + INTERVAL 2 MONTH + INTERVAL 2 DAY)::DATE AS sweep_date
    FROM card_accounts WHERE expiration_date < TIMESTAMP '2020-03-01'
)
SELECT a.card_id, proxy_number, client_id, subprogram_id, currency,
       (month(expiration_date) * 10000 + year(expiration_date))::INT AS month_year, sweep_date,
       coalesce(sum(amount) FILTER (kind = 'load'), 0)::DECIMAL(19, 4) AS value_load,
       coalesce(sum(amount), 0)::DECIMAL(19, 4) AS balance,
       greatest(sum(amount), 0)::DECIMAL(19, 4) AS breakage
FROM swept a
LEFT JOIN (SELECT DISTINCT * FROM card_transactions) t ON t.card_id = a.card_id AND txn_time < sweep_date
GROUP BY ALL
