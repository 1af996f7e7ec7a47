"""PageRank by power iteration (Page et al., 1999).

Each iteration sets ``rank = (1 - damping) * weight + damping * sum(rank / out_degree)`` over the
linking pages. The rank of dangling nodes is not redistributed and nothing is normalised, so ranks
can sum to less than 1. Iteration stops once the L1 norm of the change is below the tolerance.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    ln,
    pmod,
    sequence,
    xxhash64,
)

from sitelens.operators.links import LinkGraph
from sitelens.plans.lineage import IterationCheckpointer, save_with_metrics
from sitelens.plans.ordering import top_k
from sitelens.plans.skew import repartition_by_keys

logger = logging.getLogger(__name__)

# The fraction of rank propagated along links, and the convergence threshold on the L1 change.
DAMPING = 0.85
TOLERANCE = 0.005

# Pages with more outgoing edges than this, such as site maps, are salted across tasks.
_EDGES_PER_SALT = 1000
_MIN_EDGES_PER_TASK = 20_000


@dataclass(frozen=True)
class PageRankResult:
    """The final ``ranks(name, weight, rank)`` and the L1 change of each iteration."""

    ranks: DataFrame
    changes: list[float]


def build_initial_state(graph: LinkGraph, visits: DataFrame | None = None) -> DataFrame:
    """Return the initial ``id, out_degree, weight, rank`` of each page.

    A page's weight is its share of ``visits(name, requests)``. Without visits, weights are uniform.
    """
    nodes = graph.nodes.withColumn("requests", lit(0))
    if visits is not None:
        nodes = graph.nodes.join(visits, "name", "left")
    out_degrees = graph.edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("out_degree")
    )
    nodes, totals = save_with_metrics(
        nodes.join(out_degrees, "id", "left")
        .select("id", "out_degree", "requests")
        .fillna(0),
        pages=count("*"),
        requests=F.sum("requests"),
    )
    if totals["requests"]:
        weight = col("requests") / totals["requests"]
    else:
        weight = lit(1 / max(totals["pages"], 1))
    return nodes.select(
        "id", "out_degree", weight.alias("weight"), weight.alias("rank")
    )


def _pieces() -> Column:
    return ceil(col("out_degree") / _EDGES_PER_SALT)


def _partition_edges(edges: DataFrame, state: DataFrame, tasks: int) -> DataFrame:
    """Return salted edges ``src, piece, dst``, partitioned and sorted by the per-iteration join keys."""
    salt = pmod(xxhash64("dst"), _pieces()).alias("piece")
    salted_edges = edges.join(
        state.selectExpr("id AS src", "out_degree"), "src"
    ).select("src", salt, "dst")
    return repartition_by_keys(
        salted_edges, tasks, "src", "piece"
    ).sortWithinPartitions("src", "piece")


def _compute_next_state(
    state: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    rank_shares = state.filter("out_degree > 0").select(
        col("id").alias("src"),
        explode(sequence(lit(0), _pieces() - 1)).alias("piece"),
        expr("rank / out_degree").alias("inflow"),
    )
    # Map-side aggregation sums the contributions to a popular page before the shuffle.
    contributions = edges.join(rank_shares, ["src", "piece"]).selectExpr(
        "dst AS id", "inflow"
    )
    rank_sql = (
        f"{1 - damping!r}D * max(weight) + {damping!r}D * coalesce(sum(inflow), 0)"
    )
    return (
        state.select("id", "out_degree", "weight", "rank")
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("max(out_degree) AS out_degree"),
            expr("max(weight) AS weight"),
            expr(f"abs({rank_sql} - max(rank)) AS change"),
            expr(f"{rank_sql} AS rank"),
        )
    )


def iterate_until_converged(
    state: DataFrame,
    edges: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, list[float]]:
    """Iterate from ``state`` to convergence; return the final state and each iteration's L1 change.

    Each new state is saved with ``checkpoint``. The edges are partitioned and sorted once, so an
    iteration shuffles only ranks and partially aggregated contributions.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank converges only for 0 <= damping < 1 and a positive tolerance"
        )
    edges = _partition_edges(
        edges, state, edges.count() // _MIN_EDGES_PER_TASK + 1
    ).persist()
    changes: list[float] = []
    try:
        while not changes or changes[-1] >= tolerance:
            state, metrics = save_with_metrics(
                _compute_next_state(state, edges, damping),
                checkpoint,
                change=F.sum("change"),
            )
            if metrics["change"] is None:
                break
            changes.append(metrics["change"])
            logger.info(
                "ranks changed by %.6f; stopping below %g", changes[-1], tolerance
            )
    finally:
        edges.unpersist()
    return state, changes


def pagerank(
    graph: LinkGraph,
    visits: DataFrame | None = None,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> PageRankResult:
    """Compute PageRank for every page, personalised by ``visits(name, requests)`` if given."""
    checkpointer = IterationCheckpointer(graph.nodes.sparkSession, "pagerank")
    initial_state = build_initial_state(graph, visits)
    state, changes = iterate_until_converged(
        initial_state, graph.edges, checkpointer.store, damping, tolerance
    )
    return PageRankResult(
        graph.nodes.join(state, "id").select("name", "weight", "rank"), changes
    )


def get_top_pages(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return ``position, name, rank`` for the k highest-ranked pages, breaking ties by name.

    Ranks are compared to 12 digits, because the last bits depend on the order of summation.
    """
    return top_k(
        ranks.select("name", "rank"), [F.round(ln("rank"), 12).desc(), "name"], k
    )


def compare_rank_to_traffic(ranks: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each page's rank, request count and ratio of traffic share to rank share."""
    pages, totals = save_with_metrics(
        ranks.join(visits, "name", "left").select("name", "rank", "requests").fillna(0),
        rank=F.sum("rank"),
        requests=F.sum("requests"),
    )
    ratio = lit(None).cast("double")
    if totals["requests"]:
        ratio = (col("requests") / totals["requests"]) / (col("rank") / totals["rank"])
    return pages.withColumn("traffic_ratio", ratio)
