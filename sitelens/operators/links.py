"""Build and audit a site's link graph.

Pages are ``name, html`` rows with unique names. An edge exists when a page links to the exact
name of another page; links are not trimmed, decoded or resolved. Links are deduplicated within
each page's row, so producing distinct edges requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    when,
)

from sitelens.functions import text
from sitelens.operators.corpus import occurrences
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import with_position, with_sorted_id
from sitelens.plans.skew import salted_join
from sitelens.sources.files import PAGE_SUFFIX

GRAPH_PREFIX = "graph/"


@dataclass(frozen=True)
class LinkGraph:
    """A materialized graph for iterative algorithms: ``nodes(id, name)`` and ``edges(src, dst)`` by id.

    Ids follow the code point order of the names, so the minimum id maps to the minimum name.
    """

    nodes: DataFrame
    edges: DataFrame


def is_page_name(name: Column, prefix: str = "") -> Column:
    """Return whether a name has the given prefix and the page suffix (case-sensitive)."""
    return name.startswith(prefix) & name.endswith(PAGE_SUFFIX)


def select_pages(files: DataFrame, prefix: str = "") -> DataFrame:
    """Filter ``name, html`` rows to the pages under the prefix."""
    return files.filter(is_page_name(col("name"), prefix))


def extract_links(pages: DataFrame) -> DataFrame:
    """Return ``src, position, dst`` for every link, including duplicates and self-links."""
    exploded = pages.select(
        "name", posexplode(text.links(col("html"))).alias("index", "dst")
    )
    return exploded.select(
        col("name").alias("src"), (col("index") + 1).alias("position"), "dst"
    )


def extract_link_targets(pages: DataFrame) -> DataFrame:
    """Return ``name, targets`` with each page's distinct link targets, excluding self-links."""
    targets = array_except(text.links(col("html")), array("name"))
    return pages.select("name", targets.alias("targets"))


def build_candidate_edges(targets: DataFrame) -> DataFrame:
    """Explode :func:`extract_link_targets` output into ``src, dst``, whether or not ``dst`` is a page."""
    # For a plain explode Spark adds a size filter, which would extract the links a second time.
    pairs = targets.select(
        col("name").alias("src"), explode_outer("targets").alias("dst")
    )
    return pairs.filter(col("dst").isNotNull())


def link_edges(pages: DataFrame) -> DataFrame:
    """Return the ``src, dst`` page names of each edge."""
    page_names = pages.select(col("name").alias("dst"))
    return (
        build_candidate_edges(extract_link_targets(pages))
        .join(page_names, "dst", "left_semi")
        .select("src", "dst")
    )


def build_graph(targets: DataFrame) -> LinkGraph:
    """Build and materialize the graph from :func:`extract_link_targets` output.

    Nodes get numeric ids so that iterative algorithms shuffle ids instead of names.
    """
    nodes = with_sorted_id(targets.select("name"), ["name"], "id")
    edges = (
        targets.join(nodes, "name")
        .select(col("id").alias("src"), explode_outer("targets").alias("name"))
        .join(nodes, "name")
        .select("src", col("id").alias("dst"))
    )
    return LinkGraph(nodes, materialize(edges))


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit a ``node, neighbour, outgoing`` row for both endpoints of each edge in one pass."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node, neighbour, outgoing)"
    )


def build_adjacency_lists(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``name, outgoing, incoming`` with each page's complete, sorted adjacency lists.

    Each list must fit in a single row. If hub pages have too many incoming links for that,
    use :func:`build_adjacency_chunks`.
    """
    neighbour = col("neighbour")
    outgoing = col("outgoing")
    adjacency = to_bidirectional_edges(edges).withColumnRenamed("node", "name")
    return (
        adjacency.unionByName(nodes.select("name"), allowMissingColumns=True)
        .groupBy("name")
        .agg(
            sort_array(collect_list(when(outgoing, neighbour))).alias("outgoing"),
            sort_array(collect_list(when(~outgoing, neighbour))).alias("incoming"),
        )
    )


def build_adjacency_chunks(edges: DataFrame, size: int = 1000) -> DataFrame:
    """Split the sorted adjacency lists into chunks of at most ``size``, numbered from 0.

    Returns ``name, direction, chunk, neighbours``. A hub's neighbours are range-partitioned, so
    no single task or row has to hold them all.
    """
    group_keys = ["name", "direction"]
    adjacency = to_bidirectional_edges(edges).selectExpr(
        "node AS name", "IF(outgoing, 'out', 'in') AS direction", "neighbour"
    )
    adjacency = with_position(
        materialize(adjacency), [*group_keys, "neighbour"], "position"
    )
    group_offsets = adjacency.groupBy(*group_keys).agg(F.min("position").alias("start"))
    return (
        salted_join(adjacency, group_offsets, group_keys, "neighbour")
        .groupBy(*group_keys, expr(f"(position - start) div {size}").alias("chunk"))
        .agg(sort_array(collect_list("neighbour")).alias("neighbours"))
    )


def link_audit(pages: DataFrame) -> DataFrame:
    """Count each page's links by type: edges, self-links, unknown targets and duplicates."""
    # Sort each page's links so that duplicates can be detected by comparing adjacent elements.
    sorted_links = array_prepend(sort_array(text.links(col("html"))), "")
    link_pairs = pages.select("name", sorted_links.alias("in_order")).select(
        "name",
        inline_outer(text.adjacent_pairs(col("in_order"))).alias("before", "dst"),
    )
    page_names = pages.select(col("name").alias("dst"), lit(True).alias("known"))
    return (
        link_pairs.join(page_names, "dst", "left")
        .groupBy("name")
        .agg(
            count("dst").alias("links"),
            expr("count_if(dst = name)").alias("self_links"),
            expr("count(dst) - count(known)").alias("unknown_links"),
            expr("count_if(known AND dst != name AND dst = before)").alias(
                "repeat_links"
            ),
            expr("count_if(known AND dst != name AND dst != before)").alias("edges"),
        )
    )


def broken_link_targets(files: DataFrame, prefix: str = GRAPH_PREFIX) -> DataFrame:
    """Return ``target, n, pages, first_page`` for link targets under the prefix with no matching file."""
    return (
        occurrences(select_pages(files, prefix), text.links(col("html")), "target")
        .filter(col("target").startswith(prefix))
        .groupBy("target")
        .agg(
            F.sum("n").alias("n"),
            F.sum("pages").alias("pages"),
            F.min("name").alias("first_page"),
        )
        .join(files.select(col("name").alias("target")), "target", "left_anti")
    )
