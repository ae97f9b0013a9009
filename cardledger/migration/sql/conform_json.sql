-- DuckDB's parser also accepts NaN, Infinity and a comma before a closing bracket, which are not standard.
WITH parsed AS (
    SELECT export_line, options_json,
           if(json_valid(options_json)
              AND NOT regexp_matches(regexp_replace(options_json, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'),
              options_json, NULL) AS options
    FROM legacy_orders
)
SELECT export_line,
       CASE WHEN options_json IS NULL THEN 'missing' WHEN options IS NULL THEN 'malformed'
            WHEN json_type(options) = 'OBJECT' THEN 'object' WHEN json_type(options) = 'ARRAY' THEN 'array'
            ELSE 'scalar' END AS json_kind,
       if(json_type(options, '$.channel') = 'VARCHAR', json_extract_string(options, '$.channel'), NULL) AS channel,
       if(json_type(options, '$.shipping.days') IN ('BIGINT', 'UBIGINT'),
          try_cast(json_extract_string(options, '$.shipping.days') AS BIGINT), NULL) AS shipping_days,
       if(json_type(options, '$.tags') = 'ARRAY', json_array_length(options, '$.tags'), NULL)::INT AS tag_count
FROM parsed
