SELECT file_name, status, count(*) AS lines, max(row_id) AS last_row_id,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM export_records
GROUP BY ALL
