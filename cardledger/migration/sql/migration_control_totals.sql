WITH parsed AS (
    SELECT currency, order_amount,
           if(regexp_full_match(order_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *'),
              try_cast(order_amount AS DECIMAL(38, 4)), NULL) AS wide,
           if(abs(wide) < 1000000000000000, wide, NULL) AS amount
    FROM legacy_orders
)
SELECT currency, count(*) AS exported_rows, count(*) AS stored_rows, count(*) - count(order_amount) AS missing_amounts,
       count(order_amount) - count(amount) AS rejected_amounts, count(amount) AS stored_amounts,
       coalesce(sum(amount), 0)::DECIMAL(38, 4) AS total_amount
FROM parsed GROUP BY currency
