WITH judged AS (
    SELECT c.*,
           CASE WHEN count(f.month_year) = 0 THEN 'inserted'
                WHEN count(*) = 1 AND bool_and(f.total_cards = c.total_cards AND f.total_load = c.total_load
                                               AND f.breakage = c.breakage) THEN 'kept'
                ELSE 'replaced' END AS merge_action
    FROM (${monthly_card_totals}) c
    LEFT JOIN program_month f USING (client_id, subprogram_id, month_year)
    GROUP BY ALL
)
SELECT * FROM judged
UNION ALL
SELECT client_id, subprogram_id, month_year, total_cards, total_load, breakage, 'kept'
FROM program_month ANTI JOIN judged USING (client_id, subprogram_id, month_year)
