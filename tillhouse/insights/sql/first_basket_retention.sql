WITH known AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM imported_lines
    WHERE customer_id <> 'Unknown' AND order_date IS NOT NULL
),
eligible AS (
    SELECT customer_id, bool_or(order_date - first_day BETWEEN 1 AND 90) AS returned
    FROM known
    WHERE DATE '2021-12-31' - first_day >= 90
    GROUP BY customer_id
)
SELECT
    subcategory_id,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (returned) AS came_back,
    came_back / customers AS return_rate,
    return_rate / (SELECT nullif(avg(returned::INT), 0) FROM eligible) AS lift
FROM known JOIN eligible USING (customer_id)
WHERE order_date = first_day AND subcategory_id IS NOT NULL
GROUP BY subcategory_id
