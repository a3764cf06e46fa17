"""Customer segmentation using k-means on each customer's share of spend by subcategory."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import MONEY, cents, money_sum, safe_divide
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.sales import Sales, is_known_customer
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store


def write_customer_segments(
    sales: Sales, products: DataFrame, store: Store, num_segments: int = 6
) -> None:
    """Write customer assignments to `segments` and each segment's mean profile to `profiles`."""
    lines = (
        sales.where_line("sale_amount > 0")
        .where_order(is_known_customer())
        .with_products(
            products.select("product_id", "subcategory_id").dropna(), "inner"
        )
        .counted("customer_id")
    )
    spend = materialize(
        lines.groupBy("customer_id", "subcategory_id").agg(
            F.expr("sum(sale_amount) AS amount")
        )
    )
    profiles = materialize(_build_spend_profiles(spend))
    if profiles.isEmpty():
        predictions = profiles.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_segments, seed=0, maxIter=100, tol=5e-4, predictionCol="segment"
        )
        predictions = kmeans.fit(profiles).transform(profiles)
    with store.update() as update:
        segments = update.replace(
            "segments", predictions.select("customer_id", "spend", "segment")
        )
        update.replace("profiles", _compute_mean_profiles(spend, segments))


def _build_spend_profiles(spend: DataFrame) -> DataFrame:
    """Return each customer's total `spend` and a sparse vector of its shares by subcategory."""
    feature_index = materialize(
        with_rank(spend.select("subcategory_id").distinct(), ["subcategory_id"])
    )
    entry = F.struct(F.expr("int(rank - 1) AS axis"), cents("amount").alias("cents"))
    # A customer has at most one entry per subcategory.
    customers = (
        lookup(spend, feature_index, "subcategory_id", "customer_id", "inner")
        .groupBy("customer_id")
        .agg(
            money_sum("amount").alias("spend"),
            F.sort_array(F.collect_list(entry)).alias("spent"),
        )
    )
    # Divide integer cents so that customers with equal shares get identical doubles.
    shares = F.transform(
        "spent.cents", lambda amount_cents: amount_cents / cents("spend")
    )
    # No built-in function creates a sparse vector, so write its struct and read it as VectorUDT.
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(feature_index.count()).alias("size"),
        F.col("spent.axis").alias("indices"),
        shares.alias("values"),
    )
    schema = StructType.fromDDL(f"customer_id string, spend {MONEY}").add(
        "features", VectorUDT()
    )
    return materialize(
        customers.select("customer_id", "spend", vector.alias("features")), schema
    )


def _compute_mean_profiles(spend: DataFrame, segments: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per segment.
    segment_sizes = F.broadcast(
        segments.groupBy("segment").agg(F.expr("count(*) AS customers"))
    )
    return (
        lookup(spend, segments, "customer_id", "subcategory_id", "inner")
        .groupBy("segment", "subcategory_id")
        .agg(F.sum(safe_divide("amount", "spend")).alias("shares"))
        .join(segment_sizes, "segment")
        .selectExpr(
            "segment", "customers", "subcategory_id", "shares / customers AS mean_share"
        )
    )
