"""Product assortment analysis: margins, best sellers, prices and volumes.

Products are grouped by their category as imported. Unmatched lines are grouped under a null category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, sum_money, money_or_zero, safe_divide
from tillhouse.operators.joins import (
    DimensionLookup,
    broadcast_if_small,
    materialize_for_join,
)
from tillhouse.operators.ranking import top_per_group, with_exclusive_running_total
from tillhouse.operators.series import time_window
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import checkpoint, materialize


def category_margin(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales and gross margin by category and year, with subtotals.

    Margin includes only lines with a non-null cost.
    """
    measures = {
        "sales": "sale_amount",
        "costed_sales": "nvl2(cost, sale_amount, NULL)",
        "margin": "sale_amount - cost",
    }
    product_totals = (
        warehouse.rung_up_by_date.counted("order_date")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()])
    )
    level_expr = "elt(int(grouping_id()) + 1, 'category_year', 'category', 'year', 'total') AS level"
    return (
        product_totals.join(
            broadcast_if_small(warehouse.imported_categories), "product_id", "left"
        )
        .cube("category_id", "year")
        .agg(F.expr(level_expr), *[sum_money(name).alias(name) for name in measures])
        .select("level", "category_id", "year", *measures)
        .withColumn("margin_rate", safe_divide("margin", "costed_sales"))
    )


def price_volume_bridge(warehouse: Warehouse) -> DataFrame:
    """Decompose the year-over-year sales change into new and dropped products, volume and price.

    For products sold in both years, the volume index values current-year quantities at
    prior-year prices (Laspeyres), and the price index explains the remainder (Paasche).
    """
    policy = warehouse.policy
    sales = warehouse.rung_up_by_date
    years = range(policy.first_day.year + 1, policy.last_day.year + 1)
    lines = sales.where_line("product_id IS NOT NULL AND quantity > 0").counted(
        "order_date"
    )
    yearly_sales = lines.groupBy(
        "product_id", F.year("order_date").alias("sold_in")
    ).agg(F.expr("sum(sale_amount) AS amount"), F.expr("sum(quantity) AS units"))
    # Emit each year's totals twice: as the current year and as the next year's baseline.
    exploded = yearly_sales.selectExpr(
        "*", "explode(array(sold_in, sold_in + 1)) AS year"
    )
    by_product_year = exploded.filter(F.col("year").isin(*years)).groupBy(
        "product_id", "year"
    )
    product_yoy = by_product_year.agg(
        F.expr("max(amount) FILTER (WHERE sold_in < year) AS earlier"),
        F.expr("max(amount) FILTER (WHERE sold_in = year) AS later"),
        safe_divide(
            F.expr("max(units) FILTER (WHERE sold_in = year)"),
            F.expr("max(units) FILTER (WHERE sold_in < year)"),
        ).alias("growth"),
    )
    # `growth` is non-null only for products sold in both years.
    comparable_prior_sales = F.expr("sum(earlier) FILTER (WHERE growth IS NOT NULL)")
    comparable_current_sales = F.expr("sum(later) FILTER (WHERE growth IS NOT NULL)")
    sales_at_prior_prices = F.expr("sum(earlier * growth)")
    return (
        product_yoy.join(
            broadcast_if_small(warehouse.imported_categories), "product_id", "left"
        )
        .groupBy("category_id", "year")
        .agg(
            sum_money("earlier").alias("previous_sales"),
            sum_money("later").alias("sales"),
            sum_money("later", where=F.isnull("earlier")).alias("new_sales"),
            sum_money("earlier", where=F.isnull("later")).alias("dropped_sales"),
            safe_divide(sales_at_prior_prices, comparable_prior_sales).alias(
                "volume_index"
            ),
            safe_divide(comparable_current_sales, sales_at_prior_prices).alias(
                "price_index"
            ),
        )
    )


def product_abc_classes(
    warehouse: Warehouse, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes by the cumulative sales share of higher-selling products.

    Products with zero or negative sales are assigned class D.
    """
    by_product = warehouse.rung_up_by_date.counted("order_date").groupBy("product_id")
    totals = by_product.agg(
        F.expr("sum(sale_amount) AS sales"), F.expr("max(order_date) AS last_sold")
    )
    catalog = checkpoint(
        warehouse.imported_products.join(totals, "product_id", "left").select(
            "product_id", money_or_zero("sales").alias("sales"), "last_sold"
        )
    )
    value_totals = (
        catalog.filter("sales > 0")
        .groupBy("sales")
        .agg(money_sum("sales").alias("earned"))
    )
    ranked = with_exclusive_running_total(value_totals, "earned", [F.desc("sales")])
    ranked = ranked.withColumn("total", value_totals.select(F.sum("earned")).scalar())
    # Classify by each class's minimum sales to avoid joining the ranking back.
    a_threshold, b_threshold = ranked.selectExpr(
        *[
            f"min(sales) FILTER (WHERE 100 * total_before < {percent} * total)"
            for percent in (a_percent, b_percent)
        ]
    ).first()
    sales = F.col("sales")
    abc_class = (
        F.when(sales <= 0, "D")
        .when(sales >= a_threshold, "A")
        .when(sales >= b_threshold, "B")
    )
    return catalog.withColumn("abc_class", abc_class.otherwise("C"))


def category_best_sellers(warehouse: Warehouse, count: int = 3) -> DataFrame:
    """Return the top `count` products per category and month, with their previous month's rank.

    To avoid ranking entire categories, the previous rank is computed as one plus the number of
    products that ranked higher in that month, which can be counted in parallel.
    """
    group_keys = ["category_id", "month"]
    lines = warehouse.rung_up_by_date.where_order("order_date IS NOT NULL").counted(
        "order_date"
    )
    monthly_sales = materialize(
        lines.groupBy("product_id", F.last_day("order_date").alias("month"))
        .agg(money_sum("sale_amount").alias("sales"))
        .join(broadcast_if_small(warehouse.imported_categories.dropna()), "product_id")
    )
    top_products = materialize_for_join(
        top_per_group(monthly_sales, group_keys, [F.desc("sales"), "product_id"], count)
    )
    previous_month_keys = top_products.selectExpr(
        "product_id", "last_day(add_months(month, -1)) AS month"
    )
    # Each collected list has at most `count` entries.
    next_month_top_products = materialize_for_join(
        monthly_sales.join(
            broadcast_if_small(previous_month_keys),
            ["product_id", "month"],
            "left_semi",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "collect_list(struct(product_id AS leader, sales AS bar)) AS leaders"
            )
        )
    )
    previous_ranks = (
        DimensionLookup(monthly_sales, group_keys, spread_by="product_id")
        .join(monthly_sales, next_month_top_products, "inner")
        .selectExpr("month", "product_id", "sales", "inline(leaders)")
        .filter("sales > bar OR (sales = bar AND product_id <= leader)")
        .groupBy(
            F.expr("leader AS product_id"),
            F.expr("last_day(add_months(month, 1)) AS month"),
        )
        .agg(F.expr("int(count(*)) AS previous_rank"))
    )
    return top_products.join(
        previous_ranks, ["product_id", "month"], "left"
    ).selectExpr(
        *group_keys, "rank AS sales_rank", "product_id", "sales", "previous_rank"
    )


def product_price_history(warehouse: Warehouse) -> DataFrame:
    """Build each product's price validity intervals from its most frequent line price per day."""
    sales = warehouse.rung_up_by_date
    priced_sales = sales.where_line(
        "product_id IS NOT NULL AND line_price_each IS NOT NULL"
    )
    daily_prices = (
        priced_sales.where_order("order_date IS NOT NULL")
        .counted("order_date")
        .groupBy("product_id", "order_date", "line_price_each")
        .count()
        .groupBy("product_id", F.col("order_date").alias("valid_from"))
        .agg(F.expr("max(struct(count, line_price_each)).line_price_each AS price"))
    )
    product_window = time_window("valid_from", by=["product_id"])
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "earlier_price": F.lag("price").over(product_window),
            "days_before": F.row_number().over(product_window) - 1,
            "all_days": F.count("price").over(unbounded_window),
        }
    ).filter("NOT price <=> earlier_price")
    days_before_next_change = F.coalesce(
        F.lead("days_before").over(product_window), "all_days"
    )
    return price_changes.select(
        "product_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(product_window), 1).alias("valid_to"),
        "price",
        (days_before_next_change - F.col("days_before")).alias("selling_days"),
    )


def local_product_share(warehouse: Warehouse) -> DataFrame:
    """Return monthly orders and sales, overall and for local products, with the local sales share."""
    local_products = warehouse.products.filter("local_product").select(
        "product_id", "local_product"
    )
    orders = (
        warehouse.sales()
        .with_products(local_products)
        .order_totals(
            F.expr("sum(sale_amount) FILTER (WHERE local_product) AS local_sales")
        )
    )
    monthly_totals = orders.groupBy(F.last_day("order_date").alias("month")).agg(
        F.expr("count(*) AS orders"),
        F.expr("count(local_sales) AS local_orders"),
        money_sum("sales").alias("sales"),
        sum_money("local_sales").alias("local_sales"),
    )
    return monthly_totals.withColumn(
        "local_share", safe_divide("local_sales", "sales")
    ).orderBy("month")
