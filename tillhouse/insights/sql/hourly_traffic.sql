WITH timed AS (
    SELECT *, count(DISTINCT order_date)
                  OVER (PARTITION BY location_id, dayofweek(order_date)) AS trading_days
    FROM counted_lines
    WHERE order_datetime IS NOT NULL
)
SELECT
    location_id,
    (dayofweek(order_date) + 1)::INT AS weekday_number,
    hour(order_datetime)::INT AS hour,
    count(DISTINCT order_id) AS orders,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    trading_days,
    orders / trading_days AS orders_per_day
FROM timed
GROUP BY 1, 2, 3, trading_days
