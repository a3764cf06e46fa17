WITH cents AS (
    SELECT *, (sales * 100)::BIGINT AS total, (avg_daily_sales * 100)::BIGINT AS daily
    FROM month_totals
),
compared AS (
    SELECT *, [
        [total, lag(total) OVER months], [total, lag(total, 12) OVER months],
        [daily, lag(daily) OVER months], [daily, lag(daily, 12) OVER months]
    ] AS pairs
    FROM cents
    WINDOW months AS (ORDER BY month NULLS FIRST)
),
changes AS (
    SELECT *, [
        (sign(pair[1] - pair[2]) * sign(pair[2]) * 0.0001
            * ((20000 * abs(pair[1] - pair[2]) + abs(pair[2])) // nullif(2 * abs(pair[2]), 0))
        )::DECIMAL(20, 4)
        FOR pair IN pairs
    ] AS change
    FROM compared
)
SELECT month, sales, change[1] AS sales_mom, change[2] AS sales_yoy,
       avg_daily_sales, change[3] AS avg_daily_mom, change[4] AS avg_daily_yoy
FROM changes
ORDER BY month NULLS FIRST
