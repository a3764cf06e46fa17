WITH RECURSIVE links AS (
    SELECT unnest([old_customer_id, new_customer_id]) AS card,
           unnest([new_customer_id, old_customer_id]) AS other
    FROM card_replacements
    WHERE old_customer_id <> 'Unknown' AND new_customer_id <> 'Unknown'
),
reachable (customer_id, card) AS (
    SELECT card, card
    FROM (SELECT card FROM links UNION SELECT customer_id FROM sale_orders)
    WHERE card <> 'Unknown'
    UNION
    SELECT customer_id, other FROM reachable JOIN links USING (card)
)
SELECT r.customer_id, min(card) AS identity_id, count(DISTINCT card) AS cards,
       count(order_id) AS orders, min(order_date) AS first_order
FROM reachable r LEFT JOIN sale_orders o ON o.customer_id = r.card
GROUP BY r.customer_id
