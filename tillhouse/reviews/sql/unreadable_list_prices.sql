SELECT row_id, product_id, column_name, cell
FROM (UNPIVOT product_export ON cost, price_each INTO NAME column_name VALUE cell)
WHERE NOT regexp_full_match(cell, ' *')
  AND TRY_CAST(regexp_extract(regexp_replace(cell, '^ +| +$|[$,]', '', 'g'), '^-?\d+(\.\d+)?$')
               AS DECIMAL(8, 2)) IS NULL
