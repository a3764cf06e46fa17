SELECT product_id, count(*) AS lines, sum(total_price)::DECIMAL(18, 2) AS sales
FROM export_records ANTI JOIN pos_products USING (product_id)
WHERE status = 'ok' AND product_id IS NOT NULL
GROUP BY product_id
