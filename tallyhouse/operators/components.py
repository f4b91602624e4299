"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node in its neighbourhood, and the merged
nodes form the next graph. The graph shrinks by a constant factor per iteration regardless of its
topology, so even a long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize


def connected_components(
    edges_df: DataFrame,
    final_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` linked by an (``a``, ``b``) edge with its ``component`` representative.

    Once at most ``max_solver_edges`` edges remain, ``final_solver`` replaces the remaining
    iterations. It must map each ``node`` of those edges to the ``leader`` of its whole component.
    """
    edges_df = materialize(_simplify_edges(edges_df))
    mappings = []
    while (edge_count := edges_df.count()) > max_solver_edges:
        leaders_df = materialize(_select_leaders(edges_df, seed=len(mappings)))
        mappings.append(leaders_df)
        edges_df = materialize(
            _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges_df, "a", leaders_df), "b", leaders_df
                )
            )
        )
    if edge_count:
        mappings.append(materialize(final_solver(edges_df)))
    if not mappings:
        return edges_df.toDF("node", "component")

    # Propagate labels back from the smallest graph so that each mapping is joined only once.
    labels_df = mappings.pop()
    while mappings:
        labels_df = materialize(
            _replace_with_leaders(mappings.pop(), "leader", labels_df)
        )
    return labels_df.select("node", F.col("leader").alias("component"))


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping_df = leaders_df.select(
        F.col("node").alias(column), F.col("leader").alias("_moved")
    )
    joined_df = join_dimension(df, mapping_df, [column])
    return joined_df.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
