"""Connected components and PageRank on undirected edges, given as (source, target) rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import DimensionLookup, lookup, materialize_for_join
from tillhouse.sources.scratch import checkpoint, materialize

STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 50


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the `component` label of each `node` that has an edge to another node.

    Each iteration merges every node into a pseudo-randomly chosen neighbour. This shrinks paths
    by a constant factor, so the number of iterations is logarithmic in path length
    (the randomised contraction of Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    edges = materialize(_normalize_edges(input_edges))
    while not edges.isEmpty():
        mapping = materialize_for_join(_select_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = edges
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            endpoint_lookup = DimensionLookup(edges, endpoint, spread_by=other_endpoint)
            contracted = endpoint_lookup.join(
                contracted, mapping.toDF(endpoint, f"new_{endpoint}"), "inner"
            )
        contracted = contracted.selectExpr(
            "new_source AS source", "new_target AS target"
        )
        edges = materialize(_normalize_edges(contracted))

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, components.toDF("component", "final"), "component", "node"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return each `node` with its degree (`partners`) and weighted PageRank `score`.

    `edges` must list each edge once, with a positive `weight` and no self-loops. Iteration stops
    when the relative error of every score is guaranteed to be within `tolerance`.
    """
    edges = materialize(edges)
    directed_edges = _symmetrize_edges(edges, "weight")
    degree_exprs = F.expr("count(*) AS partners"), F.expr("sum(weight) AS strength")
    nodes = materialize(directed_edges.groupBy("source").agg(*degree_exprs))
    node_count, total_strength = nodes.selectExpr("count(*)", "sum(strength)").first()
    if not node_count:
        return nodes.selectExpr("source AS node", "partners", "0D AS score")

    # Zero-weight self-loops carry each node's own scores through the same join.
    edge_probabilities = lookup(directed_edges, nodes, "source", "target").selectExpr(
        "source", "target", "weight / strength AS share"
    )
    transitions = materialize(
        edge_probabilities.union(nodes.selectExpr("source", "source", "0D"))
    )
    # Spark infers this filter for every step but the last. Add it so that all reuse one shuffle.
    transitions = transitions.filter("target IS NOT NULL")
    source_lookup = DimensionLookup(transitions, "source", spread_by="target")
    teleport = (1 - damping) / node_count

    def update_scores(scores: DataFrame, chebyshev_weight: float) -> DataFrame:
        # A broadcast would collect all scores on the driver at every step. The steps between two
        # checkpoints reuse one shuffle of the transitions.
        contributions = source_lookup.join_shuffled(
            transitions, scores, "inner", sized_like=nodes
        )
        totals = contributions.groupBy("target").agg(
            F.expr(f"{teleport}D + {damping}D * sum(share * score) AS settled"),
            F.expr("max(if(source = target, score, NULL)) AS current"),
            F.expr("max(if(source = target, earlier, NULL)) AS previous"),
        )
        return totals.selectExpr(
            "target AS source",
            f"previous + {chebyshev_weight}D * (settled - previous) AS score",
            "current AS earlier",
            "settled",
        )

    initial_score = f"{teleport}D + {damping / total_strength}D * strength"
    scores = nodes.selectExpr(
        "source", f"{initial_score} AS score", f"{initial_score} AS earlier"
    )
    chebyshev_weights = _generate_chebyshev_weights(damping)
    for _ in range(MAX_CHECKPOINTS):
        for chebyshev_weight in islice(chebyshev_weights, STEPS_PER_CHECKPOINT):
            scores = update_scores(scores, chebyshev_weight)
        scores = checkpoint(scores)
        scored_nodes = nodes.join(scores.hint("merge"), "source")
        if (
            _compute_error_bound(scored_nodes, damping, node_count, total_strength)
            <= tolerance
        ):
            return scored_nodes.selectExpr(
                "source AS node", "partners", "settled AS score"
            )
    raise ArithmeticError(f"PageRank did not come within {tolerance} of its solution")


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    endpoints_expr = "stack(2, source, target, target, source) AS (one, another)"
    return edges.selectExpr(endpoints_expr, *columns).toDF("source", "target", *columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("source != target").selectExpr(
        "least(source, target)", "greatest(source, target)"
    )
    return canonical_edges.toDF("source", "target").distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def sort_key_expr(node_column: str) -> str:
        return f"struct(xxhash64({seed}, {node_column}) AS draw, {node_column} AS node)"

    min_hash_node = F.expr(
        f"min(least({sort_key_expr('source')}, {sort_key_expr('target')})).node"
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("source")
        .agg(min_hash_node)
        .toDF("node", "component")
    )


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield weights that cut power iteration to a third of its steps (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _compute_error_bound(
    scored_nodes: DataFrame, damping: float, node_count: int, total_strength: float
) -> float:
    """Return an upper bound on the relative error of every `settled` score.

    Residuals within a multiple of the teleport vector bound the error by that multiple of the
    solution. Residuals within a multiple of the node strengths, which are stationary under the
    random walk, bound it by a multiple of the strengths. Combining both is usually much tighter
    on hubs.
    """
    residual = f"abs(settled - earlier) / {1 - damping}D"
    strength_term = f"{0.25 / total_strength}D * strength"
    teleport_bound = f"max({residual}) * {node_count}"
    combined_bound = f"max({residual} / ({1 / node_count}D + {strength_term})) * (1 + max({strength_term} / abs(settled)))"
    return scored_nodes.selectExpr(
        f"least({teleport_bound}, {combined_bound})"
    ).first()[0]
