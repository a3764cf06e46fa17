"""Price elasticity of demand, estimated from line quantities and unit prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans.sales import Sales


def estimate_price_elasticity(sales: Sales, products: DataFrame) -> DataFrame:
    """Estimate the least-squares slope of log quantity on log price for each subcategory.

    The model has product fixed effects, so only within-product price variation contributes. The
    slope is the sum of the products' covariances over the sum of their variances, which takes
    one aggregation rather than a regression with a dummy variable for every product.
    """
    lines = sales.where_line("quantity > 0 AND line_price_each > 0").counted()
    moments = lines.groupBy("product_id").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(line_price_each) < max(line_price_each) AS price_varies"),
        F.expr("min(quantity) < max(quantity) AS quantity_varies"),
        F.expr("regr_sxy(ln(quantity), ln(line_price_each)) AS covariation"),
        F.expr("regr_sxx(ln(quantity), ln(line_price_each)) AS variation"),
    )
    subcategory_lookup = broadcast_if_small(
        products.select("product_id", "subcategory_id").dropna()
    )
    slope_expr = "try_divide(sum(if(quantity_varies, covariation, 0)), sum(variation))"
    return (
        moments.filter("price_varies")
        .join(subcategory_lookup, "product_id")
        .groupBy("subcategory_id")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(*) AS products"),
            F.expr(f"{slope_expr} AS elasticity"),
        )
    )
