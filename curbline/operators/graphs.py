"""Graph algorithms over edges between zones. Edges are directed from ``src`` to ``dst``.

State is checkpointed every iteration or every few, so query plans stay short and losing an executor
costs at most the iterations since the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from curbline.frames import as_schema, create_small_df
from curbline.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 8
_RESIDUAL_COLUMNS = [f"wave_{number}" for number in range(_CHECKPOINT_INTERVAL + 1)]
_RIDGE_PENALTY = 1e-13


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths by total ``cost``, breaking ties by fewest hops (``legs``).

    Costs must be positive integers, with one edge per pair. Each iteration doubles the path length
    covered: a shortest path of more than n hops begins with a shortest path of exactly n, so only
    those have to be extended. A graph with 1,000-hop paths takes ten iterations.
    """
    shortest_paths = edges.select("src", "dst", "cost", lit(1).alias("legs"))
    max_hops = 1
    while not (frontier := shortest_paths.filter(col("legs") == max_hops)).isEmpty():
        extended_paths = (
            frontier.alias("head")
            .join(shortest_paths.alias("tail"), col("head.dst") == col("tail.src"))
            .filter(col("head.src") != col("tail.dst"))
            .select(
                "head.src",
                "tail.dst",
                (col("head.cost") + col("tail.cost")).alias("cost"),
                (col("head.legs") + col("tail.legs")).alias("legs"),
            )
        )
        max_hops *= 2
        shortest_paths = materialize(
            _select_min_cost_paths(
                shortest_paths.unionByName(extended_paths), most_legs=max_hops
            )
        )
    return shortest_paths


def _select_min_cost_paths(paths: DataFrame, most_legs: int) -> DataFrame:
    """Return the lowest-cost path for each pair of nodes, breaking ties by fewest hops.

    ``cost`` and ``legs`` are packed into a single integer to allow a hash aggregation.
    """
    base = most_legs + 1
    ranked = paths.groupBy("src", "dst").agg(
        F.min(col("cost") * base + col("legs")).alias("rank")
    )
    cost = expr(f"rank div {base}")
    legs = (col("rank") % base).cast("int")
    return ranked.select("src", "dst", cost.alias("cost"), legs.alias("legs"))


def find_connected_components(successors: DataFrame) -> DataFrame:
    """Find the connected components of a graph where each ``node`` has at most one ``successor``.

    Adds ``component``, the minimum node ID in the component, and ``size``. Following successors
    leads all nodes of a component to the same cycle or sink node. Pointer doubling reaches it in
    log2(nodes) iterations, and the cycle's minimum node ID distinguishes the components.
    """
    nodes = materialize(successors)
    pointers = nodes.select(
        "node",
        coalesce("successor", "node").alias("ahead"),
        col("node").alias("lowest"),
    )

    def join_next_pointers(pointers: DataFrame) -> DataFrame:
        next_pointers = pointers.toDF("ahead", "further_ahead", "lowest_ahead")
        return pointers.join(next_pointers, "ahead")

    for _ in range(nodes.count().bit_length()):
        pointers = materialize(
            join_next_pointers(pointers).select(
                "node",
                col("further_ahead").alias("ahead"),
                least("lowest", "lowest_ahead").alias("lowest"),
            )
        )
    cycles = join_next_pointers(pointers).select(
        "node", col("lowest_ahead").alias("cycle")
    )
    components = cycles.groupBy("cycle").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    labelled = nodes.join(cycles, "node").join(components, "cycle")
    return labelled.select("node", "successor", "component", "size")


def compute_pagerank(
    edges: DataFrame, by: Sequence[str], damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank for each graph identified by the non-null ``by`` columns.

    Returns ``by``, ``node``, ``out_weight``, ``in_weight`` and ``score``. The L1 error of each
    graph's scores is at most ``tolerance``.

    A random walk starts at every node and continues with probability ``damping``; scores are
    proportional to the total expected visits. Each iteration propagates the residual, the mass of
    the walks still active (the ``wave_*`` columns). At each checkpoint, the remaining residuals are
    extrapolated from the recent ones; see :func:`_compute_extrapolation`. This collects one row of
    aggregates per graph to the driver, which is also used to check convergence.
    """
    node_keys = [*by, "node"]
    spark = edges.sparkSession
    nodes, transitions = _build_nodes_and_transitions(
        materialize(edges.select(*by, "src", "dst", "weight")), by
    )
    # Zero-probability self-loops carry each node's own state into the next iteration.
    self_loops = nodes.select(
        *node_keys, col("node").alias("dst"), lit(0.0).alias("chance")
    )
    damped_transitions = transitions.withColumns(
        {"chance": damping * col("chance"), "stays": lit(0)}
    )
    transitions = materialize(
        damped_transitions.unionByName(self_loops.withColumn("stays", lit(1)))
    )
    key_fields = [nodes.schema[name] for name in by]
    weights_schema = StructType(
        [*key_fields, *as_schema("ahead array<double>, past array<double>")]
    )

    def init_state(df: DataFrame, visits_expr: str, residual_expr: str) -> DataFrame:
        zero_exprs = (f"0D AS {name}" for name in _RESIDUAL_COLUMNS[:-1])
        return df.selectExpr(
            *node_keys,
            f"{visits_expr} AS visits",
            *zero_exprs,
            f"{residual_expr} AS {_RESIDUAL_COLUMNS[-1]}",
        )

    def build_weighted_sum(weights_col: str) -> str:
        return " + ".join(
            f"{weights_col}[{i}] * {residual}"
            for i, residual in enumerate(_RESIDUAL_COLUMNS)
        )

    # Shift the residuals through fixed columns so that all iterations reuse the same generated code.
    iteration_aggs = [
        expr(f"sum((visits + {_RESIDUAL_COLUMNS[0]}) * stays) AS visits"),
        *(
            expr(f"sum({newer} * stays) AS {older}")
            for older, newer in pairwise(_RESIDUAL_COLUMNS)
        ),
        expr(f"sum({_RESIDUAL_COLUMNS[-1]} * chance) AS {_RESIDUAL_COLUMNS[-1]}"),
    ]
    state = init_state(nodes, "0D", "1D")
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            # The aggregates are already partitioned by the join key, so each iteration shuffles once.
            contributions = transitions.join(state.hint("shuffle_hash"), node_keys)
            state = contributions.groupBy(*by, col("dst").alias("node")).agg(
                *iteration_aggs
            )
        state = materialize(state)
        extrapolations = {
            tuple(row[: len(by)]): _compute_extrapolation(*row[len(by) :])
            for row in state.groupBy(*by).agg(*_build_residual_aggregates()).collect()
        }
        weight_rows = [
            (*key, step.ahead, step.past) for key, step in extrapolations.items()
        ]
        weighted_state = state.join(
            create_small_df(spark, weight_rows, weights_schema), list(by)
        )
        state = init_state(
            weighted_state,
            f"visits + {build_weighted_sum('past')}",
            build_weighted_sum("ahead"),
        )
        # A residual adds up to 1 / (1 - damping) times its norm in future visits, and normalizing
        # the scores can double that error.
        if all(
            2 * step.relative_size / (1 - damping) <= tolerance
            for step in extrapolations.values()
        ):
            totals = state.groupBy(*by).agg(F.sum("visits").alias("total"))
            score = (col("visits") / col("total")).alias("score")
            ranked = nodes.join(state, node_keys).join(totals, list(by))
            return ranked.select(*node_keys, "out_weight", "in_weight", score)


class _Extrapolation(NamedTuple):
    """Weights that combine residuals into the next residual (``ahead``) and visits (``past``)."""

    ahead: list[float]
    past: list[float]
    relative_size: float


def _build_residual_aggregates() -> list[Column]:
    """Build the per-graph aggregates that are passed to :func:`_compute_extrapolation`."""
    dot_products = (
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    )
    residual_sums = (f"sum({residual})" for residual in _RESIDUAL_COLUMNS)
    scalar_exprs = ["count(*)", "sum(visits)", f"sum(abs({_RESIDUAL_COLUMNS[-1]}))"]
    array_exprs = (
        f"array({', '.join(exprs)})" for exprs in (residual_sums, dot_products)
    )
    return list(map(expr, [*scalar_exprs, *array_exprs]))


def _compute_extrapolation(
    num_nodes: int,
    visits: float,
    last_norm: float,
    residual_sums: list[float],
    dot_products: list[float],
) -> _Extrapolation:
    """Apply reduced-rank extrapolation: find the weighted mean of residuals with minimum L2 norm.

    Any weighted mean of the iterates is also a valid state, whose residual is the same mean of
    their residuals. It is used only if its L1 norm is guaranteed to be below that of the last
    residual, so extrapolating never worsens the error bound.
    """
    gram = np.zeros((len(_RESIDUAL_COLUMNS),) * 2)
    gram[np.triu_indices(len(_RESIDUAL_COLUMNS))] = dot_products
    gram += np.triu(gram, 1).T
    residual_weights = np.eye(len(_RESIDUAL_COLUMNS))[-1]
    norm = last_norm
    if last_norm > np.finfo(float).eps:
        # The ridge penalty exceeds the rounding error in the sums, so the norm is not underestimated.
        l2_norms = np.sqrt(gram.diagonal())
        cosines = gram / np.outer(l2_norms, l2_norms) + _RIDGE_PENALTY * np.eye(
            len(_RESIDUAL_COLUMNS)
        )
        weights = (
            np.linalg.solve(cosines, l2_norms[0] / l2_norms) * l2_norms[0] / l2_norms
        )
        if (l1_bound := l2_norms[0] * np.sqrt(num_nodes / weights.sum())) < last_norm:
            residual_weights = weights / weights.sum()
            norm = l1_bound
    visit_weights = np.append(np.cumsum(residual_weights[:0:-1])[::-1], 0)
    return _Extrapolation(
        residual_weights.tolist(),
        visit_weights.tolist(),
        norm / abs(visits + visit_weights @ residual_sums),
    )


def _build_nodes_and_transitions(
    edges: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each node's weighted degrees and each edge's transition probability (``chance``)."""
    node_keys = [*by, "node"]
    weight = col("weight")
    zero = lit(0).cast("bigint")
    endpoints = array(
        struct(col("src").alias("node"), weight.alias("out"), zero.alias("in")),
        struct(col("dst").alias("node"), zero.alias("out"), weight.alias("in")),
    )
    nodes = materialize(
        edges.select(*by, inline(endpoints))
        .groupBy(*node_keys)
        .agg(F.sum("out").alias("out_weight"), F.sum("in").alias("in_weight"))
    )
    transitions = edges.withColumnRenamed("src", "node").join(nodes, node_keys)
    return nodes, transitions.select(
        *node_keys, "dst", (weight / col("out_weight")).alias("chance")
    )
