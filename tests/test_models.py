"""Test each model against a simple baseline on held-out data, and on small synthetic datasets."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests import awkward
from tests.support import (
    assert_rows_equal,
    query,
    rows,
    write_store_from_orders,
    write_tables,
)
from tillhouse.models import jobs, recommendations
from tillhouse.registry import shared_relations
from tillhouse.sources.store import Store

CUSTOMER_OUTCOMES_SQL = """
    SELECT customer_id, DATE '2021-09-30' - max(order_date) FILTER (past) AS days_away,
           bool_and(past) AS churned, sum(total_price) FILTER (past), sum(if(past, 0, total_price))
    FROM (SELECT *, order_date <= DATE '2021-09-30' AS past FROM counted_lines)
    WHERE customer_id NOT IN ('Unknown', '100000001') AND order_date <= DATE '2021-12-31'
    GROUP BY customer_id
    HAVING bool_or(past)"""
PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, subcategory_id, order_date <= DATE '2021-09-30'
    FROM counted_lines JOIN pos_products USING (product_id)
    WHERE total_price > 0 AND customer_id NOT IN ('Unknown', '100000001')
      AND order_date <= DATE '2021-12-31'"""
SPEND_SQL = """
    SELECT customer_id, subcategory_id, sum(total_price)::DOUBLE AS amount
    FROM imported_lines
    WHERE total_price > 0 AND customer_id <> 'Unknown' AND subcategory_id IS NOT NULL
    GROUP BY ALL"""
RECENT_SPEND_SQL = """
    SELECT customer_id, sum(total_price) FROM counted_lines
    WHERE order_date BETWEEN DATE '2020-10-01' AND DATE '2021-09-30' GROUP BY ALL"""
DAILY_SALES_SQL = """
    SELECT category_id, order_date, sum(total_price) FROM imported_lines
    WHERE order_date IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module")
def sample_dir(samples):
    return str(samples / "sf0.1")


def exact(data_dir: str, sql: str):
    return query(data_dir, shared_relations() + sql)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores_beat_recency_and_base_rate_baselines(spark, sample_dir):
    result_df = jobs.churn_scores(spark, sample_dir)
    expected = [row[:3] for row in rows(exact(sample_dir, CUSTOMER_OUTCOMES_SQL))]
    assert [row[:3] for row in rows(result_df)] == expected
    scored = result_df.toPandas()
    churned = scored.churned
    probability = scored.churn_probability
    assert probability.between(0, 1).all()
    assert area_under_curve(churned, probability) > area_under_curve(
        churned, scored.days_away
    )
    assert ((churned - probability) ** 2).mean() < 0.6 * churned.var(ddof=0)


def test_predicted_revenue_beats_mean_baseline_and_total_is_within_tolerance(
    spark, sample_dir
):
    results = rows(jobs.predict_customer_revenue(spark, sample_dir))
    expected = [
        (row[0], *row[3:]) for row in rows(exact(sample_dir, CUSTOMER_OUTCOMES_SQL))
    ]
    assert [row[:3] for row in results] == expected
    actual, predicted = np.array([row[2:] for row in results], dtype=float).T
    assert predicted.min() >= 0
    assert ((actual - predicted) ** 2).mean() < 0.85 * actual.var()
    assert 0.7 < predicted.sum() / actual.sum() < 1.3


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_sales = defaultdict(
        int, {row[:2]: row[2] for row in rows(exact(sample_dir, DAILY_SALES_SQL))}
    )
    results = rows(jobs.forecast_daily_sales(spark, sample_dir))
    assert len(results) == 28 * len({category for category, _ in daily_sales})
    error = naive_error = 0
    for category, day, sales, forecast in results:
        assert sales == daily_sales[category, day]
        weeks_ahead = (day - date(2021, 12, 4)).days // 7 + 1
        naive_error += float(
            abs(sales - daily_sales[category, day - timedelta(weeks=weeks_ahead)])
        )
        error += abs(float(sales) - forecast)
    assert error < 0.9 * naive_error


def test_forecast_learns_weekly_seasonality_and_holidays(spark, tmp_path):
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(1096)]
    open_days = [
        day for day in days if day.weekday() and (day.month, day.day) != (12, 25)
    ]
    data_dir = write_store_from_orders(
        tmp_path, [(None, day, 10 * day.weekday()) for day in open_days]
    )
    results = rows(jobs.forecast_daily_sales(spark, data_dir))
    assert [row[3] for row in results] == pytest.approx(
        [float(row[2]) for row in results]
    )


def test_predictions_are_robust_to_outlier_order(spark, tmp_path):
    # Half of the customers order weekly and half only once, so the classes are perfectly separable.
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(1096)]
    orders = [(f"regular {day.weekday()}", day, 100) for day in days]
    orders += [(f"once {day}", day, 100) for day in days[:7]] + [
        ("once", "2021-09-01", 900_000)
    ]
    data_dir = write_store_from_orders(tmp_path, orders)

    assert all(
        abs(row[2] - row[3]) < 0.5
        for row in rows(jobs.churn_scores(spark, data_dir))[1:]
    )
    predicted = [row[3] for row in rows(jobs.predict_customer_revenue(spark, data_dir))]
    assert sum(predicted) == pytest.approx(9200, rel=0.3)
    forecast = [row[3] for row in rows(jobs.forecast_daily_sales(spark, data_dir))]
    assert forecast == pytest.approx([100] * 28, rel=0.1)


def test_predicted_revenue_reflects_recurring_high_spend_but_not_outliers(
    spark, tmp_path
):
    order_dates = [
        date(year, month, 15) for year in (2020, 2021) for month in range(1, 13)
    ]
    orders = [
        (key, day, 10_000 if key < 250 else 40)
        for key in range(5000)
        for day in order_dates
    ]
    orders.append((4999, "2021-05-02", 900_000))
    results = rows(
        jobs.predict_customer_revenue(spark, write_store_from_orders(tmp_path, orders))
    )
    assert len(results) == 5000
    assert sum(row[3] for row in results) == pytest.approx(
        3 * (250 * 10_000 + 4750 * 40), rel=0.1
    )
    assert all(0.5 < row[3] / float(row[2]) < 2 for row in results if row[0] != "4999")
    assert all(row[3] < 1000 for row in results if row[0] == "4999")


def test_campaign_pairs_customers_by_revenue_at_risk_and_randomizes_arms(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    store = Store(spark)
    campaign = jobs.publish_retention_campaign(spark, data_dir, store.root).toPandas()
    campaign = campaign.sort_values(
        ["revenue_at_risk", "customer_id"], ascending=[False, True]
    )
    assert list(campaign.priority) == list(range(1, len(campaign) + 1))

    by_customer = campaign.set_index("customer_id")
    recent_spend = dict(rows(exact(data_dir, RECENT_SPEND_SQL)))
    assert sorted(by_customer.index) == [
        row[0] for row in rows(exact(data_dir, CUSTOMER_OUTCOMES_SQL))
    ]
    assert dict(by_customer.recent_revenue) == {
        k: recent_spend.get(k, 0) for k in by_customer.index
    }
    revenue_at_risk = campaign.churn_probability * campaign.recent_revenue.astype(float)
    assert list(campaign.revenue_at_risk) == pytest.approx(list(revenue_at_risk))
    offers = store.read("suggestions").where("suggestion_rank = 1")
    assert dict(by_customer.product_id.dropna()) == {
        row[0]: row[2] for row in rows(offers)
    }

    targeted, untargeted = np.split(campaign.arm.to_numpy(), [len(campaign) // 10 * 2])
    assert set(untargeted) == {"none"}
    assert {tuple(sorted(pair)) for pair in targeted.reshape(-1, 2)} == {
        ("control", "offer")
    }
    assert 0.3 < np.mean(targeted[::2] == "offer") < 0.7


@pytest.mark.parametrize(
    "job, cutoff, learned",
    [
        (jobs.churn_scores, "2021-09-30", ["customer_id", "churn_probability"]),
        (
            jobs.predict_customer_revenue,
            "2021-09-30",
            ["customer_id", "predicted_revenue"],
        ),
        (jobs.recommend_products, "2021-09-30", ["*"]),
        (jobs.forecast_daily_sales, "2021-12-03", ["category_id", "day", "forecast"]),
    ],
)
def test_no_data_leakage_from_future_or_undated_orders(
    spark, awkward_dir, tmp_path, job, cutoff, learned
):
    tables = awkward.tables()
    tables["pos_orders"] = [
        o for o in tables["pos_orders"] if o[2:] and o[2] and str(o[2]) <= cutoff
    ]
    full_data_rows = rows(job(spark, awkward_dir).select(learned))
    assert full_data_rows and all(
        np.isfinite(row[-1]) and row[-1] >= 0 for row in full_data_rows
    )
    assert_rows_equal(
        rows(job(spark, write_tables(tmp_path, **tables)).select(learned)),
        full_data_rows,
    )


@pytest.mark.parametrize(
    "job, without_sales, with_one_sale",
    [
        (jobs.churn_scores, 0, 1),
        (jobs.predict_customer_revenue, 0, 1),
        (jobs.forecast_daily_sales, 0, 28),
        (jobs.customer_taste_segments, 0, 1),
        (jobs.recommend_products, 0, 0),
        (jobs.suggest_subcategory, 0, 1),
        (jobs.loyalty_effect, 5, 5),
    ],
)
def test_models_handle_empty_and_single_sale_inputs(
    spark, empty_dir, tmp_path, job, without_sales, with_one_sale
):
    data_dir = write_store_from_orders(
        tmp_path, [("A", "2021-09-30", 5)], pos_products=[(1, "Oats", None, 1)]
    )
    assert len(rows(job(spark, empty_dir))) == without_sales
    assert len(rows(job(spark, data_dir))) == with_one_sale


def test_segments_are_compact_and_profiles_match_centroids(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        results = jobs.customer_taste_segments(
            spark, data_dir, str(tmp_path)
        ).toPandas()
        results = results.set_index("customer_id").sort_index()
        spend = exact(data_dir, SPEND_SQL).to_pandas()
        spend = spend.pivot(
            index="customer_id", columns="subcategory_id", values="amount"
        )
        spend = spend.fillna(0)
        assert results.spend.astype(float).to_dict() == pytest.approx(
            spend.sum(axis=1).to_dict()
        )

        profiles = spend.div(spend.sum(axis=1), axis=0)
        centroids = profiles.groupby(results.segment).mean()
        distances = ((profiles.values[:, None] - centroids.values[None]) ** 2).sum(
            axis=2
        )
        assigned_distances = distances[np.arange(len(results)), results.segment]
        assert list(centroids.index) == list(range(6))
        assert (assigned_distances == distances.min(axis=1)).mean() > 0.98
        assert (
            assigned_distances.sum()
            < 0.92 * ((profiles - profiles.mean()) ** 2).values.sum()
        )
        for segment, _, subcategory, share in rows(
            Store(spark, tmp_path).read("profiles")
        ):
            assert share == pytest.approx(centroids.loc[segment, subcategory])


def test_recommendations_match_brute_force_top_k_of_unpurchased_products(
    spark_at_scale, samples, awkward_dir, monkeypatch
):
    prior = 4
    monkeypatch.setattr(recommendations, "PRIOR_WEIGHTS", [prior])
    monkeypatch.setattr(recommendations, "PAGE_SIZE", 7)
    for data_dir in (awkward_dir, str(samples / "sf0.01")):
        history = [row[:3] for row in rows(exact(data_dir, PURCHASES_SQL)) if row[3]]
        buyer_counts = Counter(
            (product, subcategory) for _, product, subcategory in history
        )
        subcategory_totals = Counter(subcategory for _, _, subcategory in history)
        expected = []
        for customer in sorted({row[0] for row in history}):
            purchased = {row[1:] for row in history if row[0] == customer}
            purchase_counts = Counter(subcategory for _, subcategory in purchased)
            affinity = {
                s: purchase_counts[s] / subcategory_totals[s] + prior / len(history)
                for s in subcategory_totals
            }
            scores = sorted(
                (-count * affinity[subcategory] / (len(purchased) + prior), product)
                for (product, subcategory), count in buyer_counts.items()
                if (product, subcategory) not in purchased
            )
            expected += [
                (customer, rank, p, -score)
                for rank, (score, p) in enumerate(scores[:10], 1)
            ]
        assert_rows_equal(
            rows(jobs.recommend_products(spark_at_scale, data_dir)), expected
        )


def test_recommendation_precision_is_comparable_to_popularity_baseline(
    spark, sample_dir
):
    history, holdout = defaultdict(set), set()
    for customer, product, _, is_training in rows(exact(sample_dir, PURCHASES_SQL)):
        if is_training:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in islice((p for p in best_sellers if p not in purchased), 10)
    }
    recommended = set(
        rows(
            jobs.recommend_products(spark, sample_dir).select(
                "customer_id", "product_id"
            )
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) >= 0.95 * len(baseline & holdout)


def test_subcategory_classifier_has_low_error_rate(spark, sample_dir):
    labelled = [
        row for row in rows(jobs.suggest_subcategory(spark, sample_dir)) if row[1]
    ]
    assert np.mean([label != prediction for _, label, prediction, _ in labelled]) < 0.05
    assert all(0 < confidence < 1 for *_, confidence in labelled)


def test_subcategory_predictions_are_leave_one_out(spark, tmp_path):
    products = [
        ("Rolled oats", 1),
        ("OATS", 1),
        ("Fine oats", 1),
        ("Misfiled oats", 2),
        ("Soap", 2),
    ]
    products += [("olive SOAP", None), ("!?", 404), (None, 1)]
    data_dir = write_tables(
        tmp_path,
        pos_subcategories=[(1,), (2,)],
        pos_products=[
            (key, name, None, label) for key, (name, label) in enumerate(products)
        ],
    )
    actual = [row[1:3] for row in rows(jobs.suggest_subcategory(spark, data_dir))]
    assert actual == [(1, 1), (1, 1), (1, 1), (2, 1), (2, 1), (None, 2), (None, 1)]


def test_elasticity_controls_for_product_fixed_effects(spark, tmp_path):
    # Quantity falls with the square of the price, although the higher-priced product sells more.
    sales = [
        (1, 16, 1),
        (1, 4, 2),
        (1, 1, 4),
        (2, 400, 100),
        (2, 100, 200),
        (3, 7, 1),
        (3, 7, 3),
    ]
    data_dir = write_tables(
        tmp_path,
        pos_orders=[(1,)],
        pos_products=[(1, None, None, 10), (2, None, None, 10), (3, None, None, 11)],
        pos_lines=[
            (key, 1, p, units, None, price, 1)
            for key, (p, units, price) in enumerate(sales)
        ],
    )
    assert rows(jobs.price_elasticity(spark, data_dir)) == [
        (10, 5, 2, pytest.approx(-2)),
        (11, 2, 1, 0),
    ]


def test_loyalty_effect_controls_for_order_date(spark, tmp_path):
    # A loyalty card adds 2 to every order, but is mostly used on the day when everyone spends more.
    low_spend_day = date(2021, 1, 1)
    high_spend_day = date(2021, 1, 2)
    orders = [(None, low_spend_day, 10)] * 5 + [
        (None, high_spend_day, 50),
        ("100000001", high_spend_day, 900),
    ]
    orders += [
        ("A", low_spend_day, 12),
        ("A", high_spend_day, 52),
        ("B", high_spend_day, 52),
    ]
    actual = [
        row[:7]
        for row in rows(
            jobs.loyalty_effect(spark, write_store_from_orders(tmp_path, orders))
        )
    ]
    expected = [
        ("order_value", 2, 116 / 3, 110 / 3, 2, 0, 2),
        ("return_rate", 2, 0.5, 0, 0.5, 0.125**0.5, 0.5 + 0.5**0.5),
        ("revenue_per_member", 2, 58, 30, 28, None, 28),
        ("value_of_later_orders", 2, 52, 52, 0, None, 0),
        ("widening_revenue", 2, 100, 100, 0, None, 0),
    ]
    assert_rows_equal(actual, expected)


def test_difference_in_differences_removes_selection_bias_and_trend(spark, tmp_path):
    # Members spend 20 or 40 more at baseline, all orders rise by 5, and the card adds 2 or 4.
    early, late = date(2021, 1, 1), date(2021, 2, 1)
    orders = [(None, early, 10), ("A", early, 30), ("B", early, 50), ("C", early, 900)]
    orders += [(None, late, 15), ("A", late, 37), ("B", late, 59)]
    actual = rows(jobs.loyalty_effect(spark, write_store_from_orders(tmp_path, orders)))
    expected = [
        ("value_of_later_orders", 3, 48, 45, 3, 1, 5),
        ("widening_revenue", 3, 31, 25, 6, 2, 10),
    ]
    assert_rows_equal([row[:7] for row in actual[3:]], expected)


def test_negative_loyalty_effect_is_flagged_and_has_correct_upper_bound(
    spark, tmp_path
):
    early, late = date(2021, 1, 1), date(2021, 2, 1)
    orders = [(None, early, 10), ("A", early, 30), ("B", early, 30)]
    orders += [(None, late, 10), ("A", late, 34), ("B", late, 24)]
    actual = rows(jobs.loyalty_effect(spark, write_store_from_orders(tmp_path, orders)))
    assert_rows_equal(
        [actual[3][:8]], [("value_of_later_orders", 2, 29, 30, -1, 5, 9, True)]
    )
    assert not actual[0][7]
