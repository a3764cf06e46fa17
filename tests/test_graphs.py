from __future__ import annotations

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.support import get_physical_plan, query, rows
from tillhouse.insights.jobs import anchor_products
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.sources.scratch import checkpoint

SHARED_BASKETS_SQL = """
    WITH items AS (
        SELECT DISTINCT order_id, product_id FROM pos_lines SEMI JOIN pos_orders USING (order_id)
        WHERE total_price > 0)
    SELECT a.product_id, b.product_id, count(*)
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2"""


def make_edges_df(spark, edges):
    columns = dict(zip(["source", "target", "weight"], zip(*edges)))
    return spark.createDataFrame(pa.table(columns))


def assert_solves_page_rank(actual: list[tuple], edges: list[tuple]) -> None:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    solution = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))

    assert [row[:2] for row in actual] == list(zip(nodes, (weights > 0).sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(solution, rel=1e-3)
    assert sum(row[2] for row in actual) == pytest.approx(1, abs=1e-9)


def test_connected_components_of_long_chain_star_and_cycle(spark_at_scale):
    chain = [(key, key + 1) for key in range(300)]
    star = [(1000, key) for key in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-1, -1)]
    nodes_by_component = defaultdict(list)
    edges_df = make_edges_df(spark_at_scale, chain + star + cycle)
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]


def test_page_rank_converges_on_worst_case_graphs(spark_at_scale):
    star = [(0, key, 2) for key in range(1, 200)]
    chain = [(key, key + 1, 2 + key % 50) for key in range(300, 340)]
    edges = [*star, *chain, (500, 501, 10**6)]
    assert_solves_page_rank(
        rows(page_rank(make_edges_df(spark_at_scale, edges))), edges
    )


def test_page_rank_does_not_broadcast_scores(spark):
    edges = [(key, key + 1, 2 + key) for key in range(20)]
    with patch(
        "tillhouse.operators.graphs.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        ranked_df = page_rank(make_edges_df(spark, edges))
    assert_solves_page_rank(rows(ranked_df), edges)
    checkpoints = [call.args[0] for call in checkpoint_spy.call_args_list]
    assert checkpoints and not any(
        "Broadcast" in get_physical_plan(df) for df in [*checkpoints, ranked_df]
    )


def test_anchor_products_match_exact_page_rank(spark, samples, awkward_dir):
    for data_dir in (str(samples / "sf0.01"), awkward_dir):
        edges = rows(query(data_dir, SHARED_BASKETS_SQL))
        assert_solves_page_rank(rows(anchor_products(spark, data_dir)), edges)


def test_anchor_products_returns_no_rows_for_empty_input(spark, empty_dir):
    assert rows(anchor_products(spark, empty_dir)) == []
