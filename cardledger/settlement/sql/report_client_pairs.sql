WITH lists AS (
    SELECT report_id, month_year, string_split(client_ids, ',') AS ids, string_split(client_names, ',') AS names
    FROM report_month WHERE client_ids IS NOT NULL AND client_names IS NOT NULL
), places AS (
    SELECT *, unnest(range(1, 1 + least(len(ids) - (ids[-1] = '')::INT, len(names) - (names[-1] = '')::INT))) AS place
    FROM lists
)
SELECT report_id, month_year, place::INT AS item_no, ids[place] AS client_id, names[place] AS client_name
FROM places
