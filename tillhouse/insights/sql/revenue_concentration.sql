WITH ranked AS (
    SELECT
        customer_type,
        sum(total_price) AS spent,
        row_number() OVER (of_type ORDER BY sum(total_price) DESC) - 1 AS place,
        count(*) OVER of_type AS size,
        nullif(sum(sum(total_price)) OVER of_type, 0) AS total
    FROM customer_lines
    WHERE customer_id NOT IN ('Unknown', '100000001')
    GROUP BY customer_type, customer_id
    WINDOW of_type AS (PARTITION BY customer_type)
),
deciles AS (
    SELECT customer_type, (1 + 10 * place // size)::INT AS decile, count(*) AS customers,
           sum(spent)::DECIMAL(18, 2) AS revenue, total
    FROM ranked
    GROUP BY ALL
)
SELECT * EXCLUDE (total), revenue / total AS revenue_share,
       sum(revenue) OVER (PARTITION BY customer_type ORDER BY decile) / total AS cumulative_share
FROM deciles
ORDER BY customer_type, decile
