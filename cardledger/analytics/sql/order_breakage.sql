SELECT client_id, if(contains(address3, '_'), split_part(address3, '_', 1), rtrim(address3, ' ')) AS order_id,
       count(*) AS card_count, coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage,
       min(expiration_date) AS first_expiration, max(expiration_date) AS last_expiration
FROM cards
GROUP BY ALL
