"""Model job entry points. All accept a directory of raw tables; most also accept a warehouse.

Predictions use the orders up to a cutoff some days before the policy's last day. They are
returned with the actual outcomes from the holdout period, so that they can be evaluated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.insights.traffic import daily_category_sales
from tillhouse.loads.build import get_or_build_warehouse_store
from tillhouse.models import (
    campaign,
    elasticity,
    filing,
    forecast,
    loyalty,
    outlook,
    segments,
)
from tillhouse.models.recommendations import get_purchase_history, recommend
from tillhouse.plans.warehouse import StoredWarehouse, open_warehouse
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store

QUARTER_DAYS = 92


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Predict the probability that each known customer makes no purchase in the next quarter."""
    return outlook.churn_scores(
        _load_snapshots(spark, data_dir, days), Store(spark, output_dir)
    )


def predict_customer_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Predict each known customer's spend in the next quarter."""
    return outlook.predicted_revenue(
        _load_snapshots(spark, data_dir, days), Store(spark, output_dir)
    )


def forecast_daily_sales(
    spark: SparkSession, data_dir: str, days: int = 28, exceptional_day: float = 3
) -> DataFrame:
    """Forecast daily sales for each category, over four weeks by default.

    Historical daily totals are capped at `exceptional_day` times the rolling median.
    """
    warehouse = open_warehouse(spark, data_dir)
    daily_sales = daily_category_sales(warehouse.rung_up, warehouse.imported_categories)
    cutoff = warehouse.policy.last_day - timedelta(days)
    return forecast.forecast_daily_sales(daily_sales, cutoff, days, exceptional_day)


def customer_taste_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster customers into `count` segments by purchase mix and store each segment's profile."""
    warehouse = open_warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    segments.write_customer_segments(
        warehouse.rung_up, warehouse.imported_products, store, count
    )
    return store.read("segments")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """For each known customer, recommend ten products that they have not bought yet."""
    warehouse = open_warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    policy = warehouse.policy
    products = warehouse.imported_products
    cutoff = policy.last_day - timedelta(days)
    history = get_purchase_history(warehouse.rung_up, products, policy, cutoff)
    store.replace(suggestions=recommend(history))
    return store.read("suggestions")


def publish_retention_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str | None = None,
    share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Publish the campaign's target customers, product offers and randomized control group.

    `cutoff` is an ISO date, by default a quarter before the policy's last day. If `data_dir` holds
    raw tables, the warehouse is first built in `output_dir`.
    """
    store = Store(spark, output_dir)
    warehouse = StoredWarehouse(get_or_build_warehouse_store(spark, data_dir, store))
    default_cutoff = warehouse.policy.last_day - timedelta(QUARTER_DAYS)
    cutoff_date = date.fromisoformat(cutoff) if cutoff else default_cutoff
    campaign.publish_campaign(warehouse, store, cutoff_date, share, seed)
    return store.read("campaign")


def suggest_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's subcategory from its name, to fill missing or detect wrong labels."""
    raw = RawTables(spark, data_dir)
    return filing.suggest_subcategories(raw["pos_products"], raw["pos_subcategories"])


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each subcategory."""
    warehouse = open_warehouse(spark, data_dir)
    return elasticity.estimate_price_elasticity(
        warehouse.rung_up, warehouse.imported_products
    )


def loyalty_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds on the loyalty programme's effect on revenue and retention."""
    warehouse = open_warehouse(spark, data_dir)
    return loyalty.estimate_loyalty_effect(warehouse.rung_up, warehouse.policy)


def _load_snapshots(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir)
    policy = warehouse.policy
    return outlook.build_snapshots(
        warehouse.rung_up, policy, policy.last_day - timedelta(days)
    )
