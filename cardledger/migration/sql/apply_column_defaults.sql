SELECT export_line, card_count, 0::BIGINT AS retry_count, TIMESTAMP '2020-04-15 06:30:00' AS loaded_at,
       TIMESTAMP '2020-04-15 00:00:00' AS load_day, NULL::DATE AS closed_on, NULL::TIMESTAMP AS audited_at,
       NULL::TIMESTAMP AS changed_at, NULL::BLOB AS row_token
FROM legacy_orders
