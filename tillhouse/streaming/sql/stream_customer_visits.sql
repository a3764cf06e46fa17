WITH timed AS (
    SELECT customer_id, order_datetime,
           date_diff('second', lag(order_datetime)
               OVER (PARTITION BY customer_id ORDER BY order_datetime), order_datetime) AS pause
    FROM sale_orders
    WHERE customer_id <> 'Unknown' AND order_datetime IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
                  OVER (PARTITION BY customer_id ORDER BY order_datetime) AS visit
    FROM timed
)
SELECT customer_id, min(order_datetime) AS visit_start, max(order_datetime) AS visit_end,
       count(*) AS orders
FROM numbered
GROUP BY customer_id, visit
