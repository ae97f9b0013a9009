SELECT row_id, try_cast(round(value_load) AS INT) AS load_units, try_cast(round(breakage) AS INT) AS breakage_units,
       (value_load IS NOT NULL AND load_units IS NULL) OR (breakage IS NOT NULL AND breakage_units IS NULL) AS overflowed
FROM cards
