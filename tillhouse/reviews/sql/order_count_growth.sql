WITH compared AS (
    SELECT month, orders, [lag(orders) OVER months, lag(orders, 12) OVER months] AS earlier
    FROM month_totals
    WINDOW months AS (PARTITION BY month IS NULL ORDER BY month)
),
changes AS (
    SELECT *, [
        (sign(orders - before) * 0.0001 * ((20000 * abs(orders - before) + before) // (2 * before))
        )::DECIMAL(20, 4)
        FOR before IN earlier
    ] AS change
    FROM compared
)
SELECT month, orders, change[1] AS orders_mom, change[2] AS orders_yoy FROM changes
