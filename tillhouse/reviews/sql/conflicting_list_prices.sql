SELECT product_id, count(DISTINCT TRY_CAST(
    regexp_extract(regexp_replace(price_each, '^ +| +$|[$,]', '', 'g'), '^-?\d+(\.\d+)?$')
    AS DECIMAL(8, 2))) AS prices
FROM product_export
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING prices > 1
