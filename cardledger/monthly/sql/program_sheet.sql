-- DuckDB divides decimals in floating point, so ratios are rounded here in whole ten-thousandths.
WITH joined AS (
    SELECT f.*, d.currency, t.total_cards AS cards_to_date, t.total_load AS load_to_date, t.breakage AS breakage_to_date,
           (f.total_load * 10000)::HUGEINT AS l, (f.breakage * 10000)::HUGEINT AS b,
           (t.total_load * 10000)::HUGEINT AS tl, (t.breakage * 10000)::HUGEINT AS tb
    FROM program_month f
    JOIN (${integer_dimension}) d USING (client_id, subprogram_id)
    JOIN (${program_totals_to_date}) t USING (client_id, subprogram_id)
    WHERE f.month_year = 22020 AND t.to_date_mode = 'same_months'
), details AS (
    SELECT client_id::VARCHAR AS client_id, upper(client_name) AS client_name,
           subprogram_id::VARCHAR AS subprogram_id, upper(subprogram_name) AS subprogram_name,
           currency, total_cards, total_load,
           (sign(l) * sign(total_cards) * ((2 * abs(l) + abs(total_cards)) // nullif(2 * abs(total_cards), 0)))
               ::DECIMAL(25, 0) * 0.0001 AS avg_load,
           breakage AS net_breakage,
           (sign(b) * sign(l) * ((20000 * abs(b) + abs(l)) // nullif(2 * abs(l), 0)))
               ::DECIMAL(25, 0) * 0.01 AS breakage_pct,
           cards_to_date, load_to_date,
           (sign(tl) * sign(cards_to_date) * ((2 * abs(tl) + abs(cards_to_date)) // nullif(2 * abs(cards_to_date), 0)))
               ::DECIMAL(25, 0) * 0.0001 AS avg_load_to_date,
           breakage_to_date,
           sign(tb) * sign(tl) * ((200 * abs(tb) + abs(tl)) // nullif(2 * abs(tl), 0)) AS breakage_pct_to_date
    FROM joined
), sheet AS (
    SELECT *, 1 AS section FROM details
    UNION ALL BY NAME
    SELECT 2 AS section
    UNION ALL BY NAME
    SELECT 3 AS section, 'Total' AS client_id, currency,
           sum(COLUMNS(['total_cards', 'total_load', 'avg_load', 'net_breakage',
                        'cards_to_date', 'load_to_date', 'avg_load_to_date', 'breakage_to_date']))
    FROM details GROUP BY currency
)
SELECT row_number() OVER (
           ORDER BY section, client_name NULLS FIRST, try_cast(client_id AS BIGINT), subprogram_id::BIGINT,
                    subprogram_name NULLS FIRST, currency NULLS FIRST, total_cards NULLS FIRST,
                    total_load NULLS FIRST, net_breakage NULLS FIRST
       ) AS row_no,
       client_id, client_name, subprogram_id, subprogram_name, currency,
       total_cards::BIGINT AS total_cards, total_load::DECIMAL(19, 4) AS total_load,
       avg_load::DECIMAL(19, 4) AS avg_load, net_breakage::DECIMAL(19, 4) AS net_breakage,
       breakage_pct::DECIMAL(8, 2) AS breakage_pct, cards_to_date::BIGINT AS cards_to_date,
       load_to_date::DECIMAL(19, 4) AS load_to_date, avg_load_to_date::DECIMAL(19, 4) AS avg_load_to_date,
       breakage_to_date::DECIMAL(19, 4) AS breakage_to_date, breakage_pct_to_date::DECIMAL(8, 2) AS breakage_pct_to_date
FROM sheet
