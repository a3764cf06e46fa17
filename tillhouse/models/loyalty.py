"""Estimate bounds on the loyalty programme's effect on revenue and retention.

Point-of-sale data cannot give a point estimate: members self-select, there is no pre-enrolment
history, and repeat visits by anonymous shoppers are unobserved. The result is therefore a range
for each measure, under two assumptions (Manski and Pepper, 2000):

- monotone treatment response: a card never reduces spend or retention, so the lower bound is zero;
- monotone treatment selection: members would have spent at least as much per order as
  non-members even without a card, so the observed gap is the upper bound.

That gap is mostly selection bias, so a tighter bound compares each member's later orders with
their first visit, which the card cannot have affected yet. It assumes that, without the card,
their order values would have grown at least as much as anonymous order values did.

If expanding the programme is unprofitable even at the upper bound, it can be ruled out. Showing
that it is profitable requires offering the card to a random sample of shoppers.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.edits import union_tables
from tillhouse.plans.sales import Sales, is_known_customer
from tillhouse.policy import Policy
from tillhouse.sources.scratch import materialize


class Measure(NamedTuple):
    """An output row, defined by SQL expressions over the order and member metrics."""

    name: str
    with_card: str
    without_card_at_least: str
    standard_error: str
    basis: str

    def as_struct(self) -> Column:
        return F.struct(
            F.lit(self.name).alias("measure"),
            F.expr(self.with_card).alias("with_card"),
            F.expr(self.without_card_at_least).alias("without_card_at_least"),
            F.expr(self.standard_error).alias("standard_error"),
            F.lit(self.basis).alias("basis"),
        )


MEASURES = (
    Measure(
        "order_value",
        with_card="card_sales / card_orders",
        without_card_at_least="matched_sales / card_orders",
        standard_error="sqrt(gap_variance) / card_orders",
        basis="anonymous orders of the same day",
    ),
    Measure(
        "return_rate",
        with_card="returned / eligible",
        without_card_at_least="0D",
        standard_error="sqrt(returned / eligible * (1 - returned / eligible) / eligible)",
        basis="anonymous returns cannot be seen, so every return may be due to the card",
    ),
    Measure(
        "revenue_per_member",
        with_card="card_sales / members",
        without_card_at_least="matched_first_sales / members",
        standard_error="double(NULL)",
        basis="first visits only, at the value of anonymous orders of the same day",
    ),
    Measure(
        "value_of_later_orders",
        with_card="later_value",
        without_card_at_least="later_value - growth",
        standard_error="growth_error",
        basis="the same members' first visits, moved on as anonymous orders moved",
    ),
    Measure(
        "widening_revenue",
        with_card="anonymous_sales + anonymous_orders * growth",
        without_card_at_least="anonymous_sales",
        standard_error="anonymous_orders * growth_error",
        basis="all anonymous orders, had they grown as members' later orders did; no extra visits",
    ),
)


def estimate_loyalty_effect(
    sales: Sales, policy: Policy, retention_days: int = 90
) -> DataFrame:
    """Return a row for each of `MEASURES`, with the signed `gap` bounding the programme's effect.

    The gap is itself an estimate, so `effect_at_most` adds two standard errors where available.
    A negative gap, flagged as `against_assumptions`, means sampling noise or a violated assumption.
    """
    is_not_house_account = ~F.col("customer_id").isin(*policy.house_accounts)
    visits = materialize(
        sales.where_order(
            is_not_house_account & (F.col("order_date") <= policy.last_day)
        )
        .narrowed("customer_id", "order_date")
        .order_totals()
        .groupBy("customer_id", "order_date")
        .agg(F.expr("count(*) AS orders"), F.expr("double(sum(sales)) AS sales"))
    )
    member_visits = _add_anonymous_baseline(visits)
    anonymous_totals = visits.filter(~is_known_customer()).selectExpr(
        "sum(orders) AS anonymous_orders", "sum(sales) AS anonymous_sales"
    )
    member_metrics = _compute_member_metrics(
        member_visits, policy.last_day, retention_days
    )
    metric_rows = union_tables(
        [_compute_order_metrics(member_visits), member_metrics, anonymous_totals]
    )
    metrics = metric_rows.select(
        *[F.max(name).alias(name) for name in metric_rows.columns]
    )
    measures = F.inline(F.array(*[measure.as_struct() for measure in MEASURES]))
    gap_expr = "with_card - without_card_at_least"
    return metrics.select("members", measures).selectExpr(
        "measure",
        "zeroifnull(members) AS members",
        "with_card",
        "without_card_at_least",
        f"{gap_expr} AS gap",
        "standard_error",
        f"{gap_expr} + 2 * zeroifnull(standard_error) AS effect_at_most",
        f"round({gap_expr}, 9) < 0 AS against_assumptions",
        "basis",
    )


def _add_anonymous_baseline(visits: DataFrame) -> DataFrame:
    """Return member visits with `matched`: order count times the mean anonymous order value."""
    member_visits = visits.filter(is_known_customer())
    anonymous_visits = visits.filter(~is_known_customer())
    # All anonymous orders share one customer ID, so this has one row per day.
    daily_avg = F.broadcast(
        anonymous_visits.selectExpr("order_date", "sales / orders AS that_day")
    )
    overall_avg = anonymous_visits.selectExpr("sum(sales) / sum(orders)").scalar()
    baseline = F.col("orders") * F.coalesce("that_day", overall_avg)
    return member_visits.join(daily_avg, "order_date", "left").withColumn(
        "matched", baseline
    )


def _compute_order_metrics(visits: DataFrame) -> DataFrame:
    """Compute totals and the gap's variance, clustered by day as its orders share a baseline."""
    daily_totals = visits.groupBy("order_date").agg(
        *[F.sum(name).alias(name) for name in ("orders", "sales", "matched")]
    )
    mean_gap = "sum(gap) / sum(orders)"
    return daily_totals.selectExpr("*", "sales - matched AS gap").selectExpr(
        "sum(orders) AS card_orders",
        "sum(sales) AS card_sales",
        "sum(matched) AS matched_sales",
        f"""greatest(0, sum(gap * gap) - 2 * {mean_gap} * sum(gap * orders)
            + pow({mean_gap}, 2) * sum(pow(orders, 2))) AS gap_variance""",
    )


def _compute_member_metrics(
    visits: DataFrame, last_day: date, retention_days: int
) -> DataFrame:
    # Window partitions stay small: a customer has at most one row per day.
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    is_repeat_visit = F.col("order_date") > F.col("first_day")

    def average_per_order(amount_expr: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.expr(amount_expr))) / F.sum(
            F.when(condition, F.col("orders"))
        )

    growth = average_per_order("sales - matched", is_repeat_visit) - average_per_order(
        "sales - matched", ~is_repeat_visit
    )
    members = (
        visits.withColumn("first_day", first_day)
        .groupBy("customer_id", "first_day")
        .agg(
            F.min(F.when(is_repeat_visit, F.col("order_date"))).alias("second_day"),
            F.min_by("matched", "order_date").alias("matched_first"),
            average_per_order("sales", is_repeat_visit).alias("later_value"),
            growth.alias("growth"),
        )
    )
    is_eligible = f"first_day <= DATE '{last_day - timedelta(retention_days)}'"
    return members.selectExpr(
        "nullifzero(count(*)) AS members",
        "sum(matched_first) AS matched_first_sales",
        f"nullifzero(count_if({is_eligible})) AS eligible",
        f"count_if({is_eligible} AND datediff(second_day, first_day) <= {retention_days}) AS returned",
        "avg(later_value) AS later_value",
        "avg(growth) AS growth",
        "try_divide(stddev(growth), sqrt(count(growth))) AS growth_error",
    )
