SELECT *, avg(card_rate) OVER (PARTITION BY month IS NULL ORDER BY month ROWS 2 PRECEDING)
              AS moving_avg_card_rate
FROM (SELECT month, avg((customer_id <> 'Unknown')::INT) AS card_rate FROM sale_orders GROUP BY 1)
