WITH checked AS (
    SELECT row_id,
           concat_ws(',',
               if(client_id IS NULL OR subprogram_id IS NULL OR proxy_number IS NULL, 'missing_id', NULL),
               if(value_load IS NULL OR breakage IS NULL, 'missing_amount', NULL),
               if(breakage < 0 OR breakage > value_load, 'bad_amount', NULL),
               if(create_date IS NULL OR expiration_date IS NULL, 'missing_date', NULL),
               if(create_date > expiration_date, 'bad_dates', NULL),
               if(strftime(expiration_date, '%m%Y')::INT <> month_year, 'wrong_month', NULL),
               if(proxy_number <> '0000000000000' AND EXISTS (
                      SELECT 1 FROM cards earlier
                      WHERE earlier.proxy_number = c.proxy_number AND earlier.expiration_date = c.expiration_date
                        AND earlier.row_id < c.row_id
                  ), 'repeat', NULL)
           ) AS problems
    FROM cards c
)
SELECT *, problems = '' AS is_valid FROM checked
