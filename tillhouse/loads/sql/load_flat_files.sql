WITH figures AS (
    SELECT 'pos_lines' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::TEXT)), (typeof(min(COLUMNS(*))) = 'VARCHAR')::INT]
        FROM pos_lines) ON COLUMNS(*))
    UNION ALL
    SELECT 'pos_orders', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::TEXT)), (typeof(min(COLUMNS(*))) = 'VARCHAR')::INT]
        FROM pos_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'pos_products', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::TEXT)), (typeof(min(COLUMNS(*))) = 'VARCHAR')::INT]
        FROM pos_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'pos_subcategories', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::TEXT)), (typeof(min(COLUMNS(*))) = 'VARCHAR')::INT]
        FROM pos_subcategories) ON COLUMNS(*))
    UNION ALL
    SELECT 'pos_categories', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::TEXT)), (typeof(min(COLUMNS(*))) = 'VARCHAR')::INT]
        FROM pos_categories) ON COLUMNS(*))
)
SELECT
    table_name,
    name AS column_name,
    value[1]::BIGINT AS row_count,
    (value[1] - value[2])::BIGINT AS null_count,
    value[3]::BIGINT AS distinct_count,
    if(value[5] = 1, coalesce(value[4], 0), NULL)::BIGINT AS text_length
FROM figures
