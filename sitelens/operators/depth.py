"""Link depth: the shortest-path distance from the site's entry pages to each page."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sitelens.operators.links import LinkGraph
from sitelens.plans.lineage import IterationCheckpointer, materialize
from sitelens.plans.skew import broadcast_if_small

# Most pages are reached within a few hops. Those still unresolved at these BFS levels are mostly on chains.
_SHORTCUT_LEVELS = {4**power for power in range(1, 16)}


def _chain_links(edges: DataFrame) -> DataFrame:
    """Return the edges into pages of in-degree 1 or 2, ignoring back edges to a page's only parent."""
    sole_parent_edges = (
        edges.groupBy("dst")
        .agg(expr("IF(count(*) = 1, min(src), NULL) AS src"))
        .dropna()
    )
    back_edges = sole_parent_edges.selectExpr("dst AS src", "src AS dst")
    predecessors = (
        edges.join(back_edges, ["src", "dst"], "left_anti")
        .groupBy("dst")
        .agg(
            expr(
                "IF(count(*) <= 2, array_distinct(array(min(src), max(src))), NULL) AS sources"
            )
        )
    )
    return materialize(predecessors.selectExpr("explode(sources) AS src", "dst"))


def _build_shortcuts(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, links`` shortcuts for walks of 2, 4, 8... hops along one- and two-way chains.

    On a chain, each edge has only one predecessor in a non-backtracking walk. Each pass of pointer
    jumping doubles the distance from an edge ``src, dst`` back to its ancestor edge ``far_src, far_dst``.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "shortcuts", keep_all=True)
    chain_edges = _chain_links(edges)
    predecessors = chain_edges.selectExpr("src AS far_src", "dst AS src")
    jumps = (
        chain_edges.join(predecessors, "src")
        .filter("far_src != dst")
        .groupBy("src", "dst")
        .agg(
            expr("IF(count(*) = 1, min(far_src), NULL) AS far_src"),
            col("src").alias("far_dst"),
        )
        .dropna()
    )
    max_hops = chain_edges.count()
    for hops in (2**power for power in count()):
        jumps, metrics = checkpointer.save(
            jumps.withColumn("links", lit(hops).cast("long")), size=F.count("*")
        )
        if not metrics["size"] or 2 * hops > max_hops:
            return (
                checkpointer.read_all()
                .filter("links > 1")
                .selectExpr("far_dst AS src", "dst", "links")
            )
        next_jumps = jumps.drop("links").toDF(
            "far_src", "far_dst", "next_src", "next_dst"
        )
        jumps = jumps.join(next_jumps, ["far_src", "far_dst"]).selectExpr(
            "src", "dst", "next_src AS far_src", "next_dst AS far_dst"
        )


def _filter_active_edges(edges: DataFrame, routes: DataFrame, level: int) -> DataFrame:
    """Drop edges into pages at depth ``level`` or less, whose shortest routes are already final."""
    resolved = routes.filter(f"route.depth <= {level}").selectExpr("id AS dst")
    return materialize(edges.join(resolved, "dst", "left_anti").select("src", "dst"))


def link_depth(graph: LinkGraph, entry_pages: DataFrame) -> DataFrame:
    """Return ``name, depth, entry_page``: the fewest hops from any of the distinct ``entry_pages(name)``.

    ``entry_page`` is the nearest entry page, with ties broken by name; it and ``depth`` are null for an
    unreachable page. Uses breadth-first search, checkpointing only the routes each iteration improves.
    Deep searches add shortcut edges, so a chain of n pages takes O(log n) iterations.
    """
    checkpointer = IterationCheckpointer(
        graph.nodes.sparkSession, "depth", keep_all=True
    )
    edges = graph.edges
    weighted_edges = edges.selectExpr("src", "dst", "1L AS links")
    frontier = graph.nodes.join(entry_pages, "name", "left_semi").selectExpr(
        "id", "struct(0L AS depth, id AS entry) AS route"
    )
    for level in count():
        frontier, metrics = checkpointer.save(frontier, size=F.count("*"))
        if not metrics["size"]:
            break
        if level in _SHORTCUT_LEVELS:
            edges = _filter_active_edges(edges, checkpointer.read_all(), level)
            weighted_edges = edges.selectExpr("src", "dst", "1L AS links").union(
                _build_shortcuts(edges)
            )
        candidates = (
            weighted_edges.join(
                broadcast_if_small(frontier, metrics["size"]), expr("src = id")
            )
            .groupBy(col("dst").alias("id"))
            .agg(
                expr(
                    "min(struct(route.depth + links AS depth, route.entry AS entry)) AS route"
                )
            )
        )
        known_routes = checkpointer.read_all().toDF("page", "known")
        frontier = candidates.join(
            known_routes, expr("id = page AND known <= route"), "left_anti"
        )
    shortest_routes = (
        checkpointer.read_all()
        .groupBy("id")
        .agg(F.min("route").alias("route"))
        .select("id", "route.*")
        .join(graph.nodes.selectExpr("id AS entry", "name AS entry_page"), "entry")
    )
    return graph.nodes.join(shortest_routes, "id", "left").selectExpr(
        "name", "CAST(depth AS int) AS depth", "entry_page"
    )
