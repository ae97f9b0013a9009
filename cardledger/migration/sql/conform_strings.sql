SELECT export_line, order_guid,
       if(length(o.company_id) <= 12, o.company_id, NULL) AS company_id,
       if(length(o.contact_name) <= 20, o.contact_name, NULL) AS contact_name,
       if(length(o.currency) <= 3, o.currency, NULL) AS currency,
       order_status, notes, hex(o.artwork) AS artwork,
       concat_ws(',',
           if(length(o.company_id) > 12, 'company_id', NULL),
           if(length(o.contact_name) > 20, 'contact_name', NULL),
           if(length(o.currency) > 3, 'currency', NULL)
       ) AS errors
FROM legacy_orders o
