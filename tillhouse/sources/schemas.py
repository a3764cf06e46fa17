"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "pos_lines": """
        line_id bigint, order_id bigint, product_id bigint, quantity decimal(10,4),
        cost decimal(8,2), product_price decimal(8,2), total_price decimal(8,2),
        tax double, discount_each double""",
    "pos_orders": """
        order_id bigint, customer_id string, order_date date, order_time string,
        payment_type string, station string""",
    "pos_products": """
        product_id bigint, product_name string, product_description string,
        subcategory_id bigint, price_each decimal(8,2), cost decimal(8,2),
        active boolean, sku string""",
    "pos_subcategories": """
        subcategory_id bigint, subcategory string, category_id bigint,
        category_subcategory string""",
    "pos_categories": "category_id bigint, category string",
    "product_rules": """
        rule_id bigint, flag string, category string, subcategory_id bigint, name_text string,
        first_product_id bigint, last_product_id bigint""",
    "catalog_edits": """
        edit_id bigint, kind string, product_id bigint, subcategory_id bigint,
        category_id bigint, name_text string, new_name string,
        to_subcategory_id bigint, to_category_id bigint""",
    "sales_export": "row_id bigint, file_name string, raw_line string",
    "product_export": """
        row_id bigint, product_id bigint, category string, subcategory string,
        product_name string, cost string, price_each string""",
    "line_corrections": """
        correction_id bigint, line_id bigint, changed_at timestamp_ntz, voided boolean,
        order_id bigint, product_id bigint, quantity decimal(10,4), total_price decimal(8,2)""",
    "card_replacements": """
        replacement_id bigint, old_customer_id string, new_customer_id string,
        replaced_on date""",
}

# The five POS source tables, in dependency order (parents first).
POS_TABLES = (
    "pos_categories",
    "pos_subcategories",
    "pos_products",
    "pos_orders",
    "pos_lines",
)
