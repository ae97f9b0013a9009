SELECT row_id, 99 + row_number() OVER (ORDER BY create_date NULLS FIRST, row_id) AS card_key FROM cards
