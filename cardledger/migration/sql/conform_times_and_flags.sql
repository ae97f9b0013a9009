WITH parsed AS (
    SELECT export_line, trim(ordered_at, ' ') AS time_text, trim(ship_date, ' ') AS date_text,
           trim(is_rush, ' ') AS bit_text,
           if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND time_text >= '0001', try_cast(time_text AS TIMESTAMP), NULL) AS new_time,
           if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001',
              try_cast(date_text AS DATE), NULL) AS new_date
    FROM legacy_orders
)
SELECT export_line, new_time AS ordered_at, new_date AS ship_date,
       CASE bit_text WHEN '1' THEN true WHEN '0' THEN false END AS is_rush,
       concat_ws(',',
           if(bit_text NOT IN ('0', '1'), 'is_rush', NULL),
           if(new_time IS NULL AND NOT regexp_full_match(time_text, '0000-00-00 00:00:00(\.0+)?'), 'ordered_at', NULL),
           if(new_date IS NULL AND date_text <> '0000-00-00', 'ship_date', NULL)
       ) AS errors
FROM parsed
