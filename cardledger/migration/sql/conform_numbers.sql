WITH parsed AS (
    SELECT *,
           if(regexp_full_match(order_no, ' *[+-]?[0-9]+ *'), try_cast(order_no AS HUGEINT), NULL) AS wide_no,
           if(wide_no BETWEEN 0 AND 18446744073709551615, wide_no, NULL)::DECIMAL(20, 0) AS new_no,
           if(regexp_full_match(card_count, ' *[+-]?[0-9]+ *'), try_cast(card_count AS BIGINT), NULL) AS new_count,
           if(regexp_full_match(order_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
              AND NOT regexp_matches(order_amount, '9{36}\.99[5-9]'),  -- would round up to 10^36
              try_cast(order_amount AS DECIMAL(38, 2)), NULL) AS new_amount,
           if(regexp_full_match(fee_rate, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(fee_rate AS DOUBLE)), try_cast(fee_rate AS DOUBLE), NULL) AS new_rate
    FROM legacy_orders
)
SELECT export_line, new_no AS order_no, new_count AS card_count, new_amount AS order_amount, new_rate AS fee_rate,
       concat_ws(',',
           if(p.card_count IS NOT NULL AND new_count IS NULL, 'card_count', NULL),
           if(p.fee_rate IS NOT NULL AND new_rate IS NULL, 'fee_rate', NULL),
           if(p.order_amount IS NOT NULL AND new_amount IS NULL, 'order_amount', NULL),
           if(p.order_no IS NOT NULL AND new_no IS NULL, 'order_no', NULL)
       ) AS errors
FROM parsed p
