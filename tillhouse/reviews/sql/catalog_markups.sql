SELECT
    product_id,
    (price_each - cost)::DECIMAL(18, 2) AS unit_margin,
    (sign(unit_margin) * sign(cost) * 0.0001
        * ((abs(unit_margin * 100)::BIGINT * 20000 + abs(cost * 100)::BIGINT)
           // nullif(abs(cost * 200)::BIGINT, 0)))::DECIMAL(20, 4) AS markup
FROM pos_products
