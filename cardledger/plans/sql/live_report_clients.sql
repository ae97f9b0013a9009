-- The distinct clients that each live report lists.
SELECT DISTINCT report_id, try_cast(item AS BIGINT) AS client_id
FROM (SELECT report_id, unnest(string_split(client_ids, ',')) AS item FROM report_defs WHERE is_active AND NOT is_deleted)
WHERE regexp_full_match(item, ' *[+-]?[0-9]+ *') AND try_cast(item AS BIGINT) IS NOT NULL
