SELECT line_id, order_id, product_id, quantity, total_price, 'untouched' AS outcome
FROM pos_lines ANTI JOIN line_corrections USING (line_id)
UNION ALL
SELECT line_id, order_id, product_id, quantity, total_price,
       if(line_id IN (SELECT line_id FROM pos_lines), 'updated', 'inserted')
FROM line_corrections
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, correction_id DESC) = 1
    AND NOT voided
