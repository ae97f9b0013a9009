WITH RECURSIVE holder_ids AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY client_key) AS first_row
    FROM cards WHERE client_key NOT IN ('', '000000000')
    UNION
    SELECT row_id, min(row_id) OVER (PARTITION BY client_id, client_unique_id)
    FROM cards WHERE client_id IS NOT NULL AND client_unique_id <> ''
), links AS (
    SELECT row_id AS here, first_row AS there FROM holder_ids UNION SELECT first_row, row_id FROM holder_ids
), reached(origin, row_id) AS (
    SELECT row_id, row_id FROM cards
    UNION
    SELECT origin, there FROM reached JOIN links ON here = row_id WHERE there > origin
), grouped AS (
    SELECT row_id, min(origin) AS group_id FROM reached GROUP BY row_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_cards FROM grouped
