WITH changes AS (
    SELECT old_customer_id, arg_max(new_customer_id, replacement_id) AS new_id
    FROM card_replacements
    WHERE old_customer_id <> 'Unknown' AND new_customer_id <> 'Unknown'
    GROUP BY old_customer_id
)
SELECT order_id, o.customer_id AS previous_customer_id, coalesce(new_id, o.customer_id) AS customer_id
FROM sale_orders o LEFT JOIN changes ON old_customer_id = o.customer_id
