WITH RECURSIVE links AS (
    SELECT unnest([old_customer_id, new_customer_id]) AS card,
           unnest([new_customer_id, old_customer_id]) AS other
    FROM card_replacements
    WHERE old_customer_id <> 'Unknown' AND new_customer_id <> 'Unknown'
),
reachable (customer_id, card) AS (
    SELECT customer_id, customer_id FROM sale_orders WHERE customer_id <> 'Unknown'
    UNION
    SELECT customer_id, other FROM reachable JOIN links USING (card)
),
holders AS (
    SELECT customer_id, min(card) AS shopper, bool_or(card = '100000001') AS house
    FROM reachable GROUP BY customer_id
),
wholesale AS (
    SELECT shopper FROM trade_lines JOIN holders USING (customer_id)
    GROUP BY shopper, product_id HAVING sum(total_price) > 75
),
typed AS (
    SELECT shopper, if(shopper IN (FROM wholesale), 'Wholesale', 'Retail') AS customer_type,
           coalesce(min(year) || '-Q' || quarter(min(month)), 'AssignCohort') AS cohort
    FROM sale_orders JOIN holders USING (customer_id)
    WHERE NOT house OR shopper IN (FROM wholesale)
    GROUP BY shopper
),
entries AS (
    SELECT customer_type, unnest([cohort, 'All']) AS cohort_quarter,
           shopper, customer_id, total_price
    FROM counted_lines JOIN holders USING (customer_id) JOIN typed USING (shopper)
    UNION ALL BY NAME
    SELECT unnest(['Retail', 'Wholesale']) AS customer_type, 'All' AS cohort_quarter
)
SELECT customer_type, cohort_quarter, count(DISTINCT shopper) AS shoppers,
       count(DISTINCT customer_id) AS cards, sum(total_price)::DECIMAL(18, 2) AS revenue,
       revenue / shoppers AS revenue_per_shopper
FROM entries
GROUP BY customer_type, cohort_quarter
