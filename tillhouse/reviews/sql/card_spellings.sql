SELECT regexp_replace(lower(customer_id), '^ *0*| +$', '', 'g') AS card,
       count(DISTINCT customer_id) AS spellings
FROM sale_orders
GROUP BY 1
HAVING spellings > 1
