"""Predict churn and revenue for each known customer over the next period.

Both models train on point-in-time snapshots: a customer's features at an earlier cutoff, labelled
with their outcome in the following period. All training label periods end by the prediction
cutoff, which prevents data leakage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cents, cents_to_money, money_or_zero
from tillhouse.plans.sales import Sales, is_known_customer
from tillhouse.policy import Policy
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store

# Half-lives, in days, for the exponentially decayed sums of visits and spend.
HALF_LIVES = (15, 60, 240)

CHURN_FEATURES = (
    "ln(1 + days_away)",
    "sqrt(days_away)",
    "ln(1 + days_known)",
    "ln(visits)",
    "int(visits = 1)",
    # Expected number of missed visits, given the customer's historical visit rate.
    "ln(1 + days_away * visits / (30 + days_known - days_away))",
    *[f"ln(1 + visits_{half_life})" for half_life in HALF_LIVES],
)
REVENUE_FEATURES = (
    *[
        f"{name}_{half_life}"
        for name in ("visits", "repeat_spend")
        for half_life in HALF_LIVES
    ],
    # A one-off large purchase is predictive, but its effect is strongly sublinear.
    f"visits_{HALF_LIVES[1]} * ln(1 + largest_visit)",
)
# Outcomes above this multiple of a customer's typical spend are downweighted in training.
OUTLIER_FACTOR = 20


def build_snapshots(sales: Sales, policy: Policy, cutoff: date) -> DataFrame:
    """Build customer snapshots at the cutoff (`periods_back` 0) and at each earlier period.

    The period length is the time from the cutoff to the policy's last day, and the snapshots go
    back to its first day. `next_revenue` is the customer's spend in the period after a snapshot, or
    null if they had no orders. `repeat_spend` caps a customer's largest visit at their second
    largest, to distinguish consistently high spenders from those with one large purchase.
    """
    period_days = (policy.last_day - cutoff).days
    if period_days < 1:
        raise ValueError("the cutoff must be before the policy's last day")
    max_periods_back = max((cutoff - policy.first_day).days // period_days, 0)
    visits = (
        sales.where_order(is_known_customer(*policy.house_accounts))
        .narrowed("customer_id", "order_date")
        .order_totals()
        .groupBy("customer_id", "order_date")
        .agg(F.sum(cents("sales")).alias("cents"))
        # Repartition by customer first, to avoid shuffling the exploded rows.
        .repartition("customer_id")
        .selectExpr("*", f"explode(sequence(0, {max_periods_back})) AS periods_back")
        .selectExpr(
            "*",
            f"datediff(DATE '{cutoff}', order_date) - {period_days} * periods_back AS age",
        )
        .filter(f"age >= -{period_days}")
        .withColumn("size", F.expr("if(age >= 0, abs(cents) / 100, NULL)"))
    )
    # Window partitions stay small: each has at most one row per day.
    spend_window = Window.partitionBy("customer_id", "periods_back").orderBy(
        F.desc("size")
    )
    is_largest = F.row_number().over(spend_window) == 1
    next_largest = F.lead("size").over(spend_window)
    capped_spend = F.when(is_largest, F.zeroifnull(next_largest)).otherwise(
        F.col("size")
    )
    visits = visits.withColumn("repeated", F.signum("cents") * capped_spend)

    feature_aggs = {
        "days_away": "min(age)",
        "days_known": "max(age)",
        "visits": "count(*)",
        "largest_visit": "max(size)",
    }
    for half_life in HALF_LIVES:
        feature_aggs[f"visits_{half_life}"] = f"sum(pow(0.5, age / {half_life}))"
        feature_aggs[f"repeat_spend_{half_life}"] = (
            f"sum(pow(0.5, age / {half_life}) * repeated)"
        )
    snapshots = visits.groupBy("customer_id", "periods_back").agg(
        *[
            F.expr(f"{agg_expr} FILTER (WHERE age >= 0) AS {name}")
            for name, agg_expr in feature_aggs.items()
        ],
        cents_to_money(F.expr("sum(cents) FILTER (WHERE age >= 0)")).alias(
            "revenue_to_date"
        ),
        cents_to_money(F.expr("sum(cents) FILTER (WHERE age < 0)")).alias(
            "next_revenue"
        ),
    )
    return materialize(snapshots.filter("visits > 0"))


def churn_scores(customers: DataFrame, store: Store) -> DataFrame:
    """Predict the probability of no purchase in the next period, using logistic regression."""
    customers = customers.withColumn("churned", F.isnull("next_revenue"))
    training_set = _build_training_set(
        customers, CHURN_FEATURES, label="churned", weight="1"
    )
    # With so few features, Newton's method needs a tenth of the passes of a gradient-based solver.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, weightCol="weight"
    )
    scored = _score(
        _save_and_reload_model(estimator.fit(training_set), store, "churn_model"),
        customers,
        CHURN_FEATURES,
    )
    return scored.selectExpr(
        "customer_id", "days_away", "churned", "prediction AS churn_probability"
    )


def predicted_revenue(customers: DataFrame, store: Store) -> DataFrame:
    """Predict spend in the next period, using linear regression on recent visits and spend.

    The model is fitted to untransformed amounts. High spenders have the most variance, so they are
    downweighted, as are outcomes far above typical spend; otherwise a few rows would dominate.
    """
    customers = customers.withColumn("actual_revenue", money_or_zero("next_revenue"))
    typical_spend = f"(100 + abs(repeat_spend_{HALF_LIVES[1]}))"
    weight = f"100 / greatest({typical_spend}, abs(actual_revenue) / {OUTLIER_FACTOR})"
    training_set = _build_training_set(
        customers, REVENUE_FEATURES, label="actual_revenue", weight=weight
    )
    estimator = LinearRegression(regParam=1e-3, weightCol="weight", solver="normal")
    model = _save_and_reload_model(estimator.fit(training_set), store, "revenue_model")
    return _score(model, customers, REVENUE_FEATURES).selectExpr(
        "customer_id",
        "revenue_to_date",
        "actual_revenue",
        "greatest(prediction, 0D) AS predicted_revenue",
    )


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features")


def _build_training_set(
    customers: DataFrame, features: Sequence[str], label: str, weight: str
) -> DataFrame:
    """Return past snapshots plus two dummy rows that keep the fit defined on a short history."""
    historical_rows = customers.filter("periods_back > 0").select(
        _assemble_features(features),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    dummy_rows = customers.sparkSession.range(2, numPartitions=1).select(
        _assemble_features(["0D"] * len(features)), F.expr("double(id)"), F.lit(1.0)
    )
    return historical_rows.union(dummy_rows)


def _save_and_reload_model(model: Model, store: Store, name: str) -> Model:
    """Save a model to a new directory, commit its path to the store under `name`, and reload it."""
    path = f"{store.root}/{name}/{uuid.uuid4().hex}"
    with store.update(**{name: path}):
        model.save(path)
    return type(model).load(store.mark(name))


def _score(model: Model, customers: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(
        customers.filter("periods_back = 0").select("*", _assemble_features(features))
    )
