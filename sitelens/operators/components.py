"""Weakly connected components and rank traps of the link graph.

Both algorithms order the nodes by a hash that is reseeded on every pass. Long chains and cycles
then converge in a logarithmic number of iterations, regardless of page names. ``xxhash64`` of a
single 64-bit value is one-to-one, so the order has no ties.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from sitelens.operators.links import LinkGraph, to_bidirectional_edges
from sitelens.plans.lineage import IterationCheckpointer, materialize, save_with_metrics
from sitelens.plans.skew import broadcast_if_small, salted_join


def _label_all_nodes(graph: LinkGraph, labels: DataFrame) -> DataFrame:
    """Return ``id, name, label`` for every node; an unlabelled node becomes a singleton component."""
    labelled = graph.nodes.join(labels.hint("merge"), "id", "left")
    return materialize(labelled.withColumn("label", coalesce("label", "id")))


def _summarize_components(members: DataFrame) -> DataFrame:
    return members.groupBy("label").agg(
        F.min("name").alias("component"), F.count("*").alias("component_size")
    )


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    src_labels = labels.selectExpr("id AS src", "label AS src_label")
    dst_labels = labels.selectExpr("id AS dst", "label AS dst_label")
    node_count = labels.count()
    return edges.join(broadcast_if_small(src_labels, node_count), "src").join(
        broadcast_if_small(dst_labels, node_count), "dst"
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the labels of an earlier contraction to their final labels from the later ones."""
    label_mapping = later.selectExpr("id AS label", "label AS final")
    return earlier.join(label_mapping, "label", "left").selectExpr(
        "id", "coalesce(final, label) AS label"
    )


def weakly_connected_components(graph: LinkGraph) -> DataFrame:
    """Return ``name, component, component_size`` for each page, ignoring link direction.

    A component is identified by its minimum page name. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): every node merges into the node with the lowest hash among itself and
    its neighbours, which shrinks the graph by a constant factor, until no edges remain.
    """
    checkpointer = IterationCheckpointer(graph.edges.sparkSession, "contraction")
    edges, label_mappings = graph.edges, []
    for seed in count():
        candidates = edges.selectExpr(
            "stack(4, src, src, src, dst, dst, dst, dst, src) AS (id, label)"
        )
        min_label = expr(f"min_by(label, xxhash64({seed}, label)) AS label")
        label_mappings.append(materialize(candidates.groupBy("id").agg(min_label)))
        contracted = (
            _with_endpoint_labels(edges, label_mappings[-1])
            .filter("src_label != dst_label")
            .selectExpr(
                "least(src_label, dst_label) src", "greatest(src_label, dst_label) dst"
            )
        )
        edges, metrics = checkpointer.save(contracted.distinct(), edges=F.count("*"))
        if not metrics["edges"]:
            break
    members = _label_all_nodes(graph, reduce(_compose_labels, reversed(label_mappings)))
    node_components = salted_join(
        members, _summarize_components(members), ["label"], "id"
    )
    return node_components.select("name", "component", "component_size")


def _pivot_first_sort_key(pivot: int, seed: int) -> Column:
    """Return a unique pseudorandom sort key for ``label`` that sorts the pivot first."""
    return expr(
        f"xxhash64({seed}, label) ^ xxhash64({seed}, {pivot}L) ^ shiftleft(1L, 63)"
    )


def _propagate_min_labels(edges: DataFrame, pivot: int, seed: int) -> DataFrame:
    """Return ``id, label`` with each node's minimum ``ancestor`` and ``descendant``, including itself.

    Labels are compared by the pivot-first sort key and propagate forward and backward at once.
    Each node also adopts the label of its label (pointer jumping), which speeds up long chains.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "relatives")
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, id, next)"
    )
    candidates = arcs.selectExpr(
        "forward",
        "stack(3, id, id, id, next, next, next, next, id, NULL) AS (id, label, old)",
    )
    min_label = min_by("label", _pivot_first_sort_key(pivot, seed))
    # The pivot sorts first, so pointer jumping cannot improve the many nodes that have its label.
    can_jump = (col("label") != col("id")) & (col("label") != pivot)
    while True:
        state = candidates.groupBy("forward", "id").agg(
            min_label.alias("label"), (min_label != F.max("old")).alias("changed")
        )
        state, metrics = checkpointer.save(
            state, changes=count_if("changed"), skippers=count_if(can_jump)
        )
        if not metrics["changes"]:
            break
        edge_messages = arcs.join(
            broadcast_if_small(state.filter("changed"), metrics["changes"]),
            ["forward", "id"],
        )
        parent_labels = state.filter("label != id").selectExpr(
            "forward", "id AS label", "label AS further"
        )
        jump_nodes = broadcast_if_small(state.filter(can_jump), metrics["skippers"])
        jump_messages = jump_nodes.join(parent_labels, ["forward", "label"])
        candidates = (
            state.selectExpr("forward", "id", "label", "label AS old")
            .union(edge_messages.selectExpr("forward", "next", "label", "NULL"))
            .union(jump_messages.selectExpr("forward", "id", "further", "NULL"))
        )
    label_pair = struct(
        expr("max(label) FILTER (WHERE forward) AS ancestor"),
        expr("max(label) FILTER (WHERE NOT forward) AS descendant"),
    )
    return checkpointer.store(state.groupBy("id").agg(label_pair.alias("label")))


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int | None]:
    """Drop edges that cannot lie on a cycle because an endpoint has zero in-degree or out-degree.

    Also return the pivot: the node with the largest product of in-degree and out-degree.
    """
    degree_product = expr("double(count_if(outgoing)) * count_if(NOT outgoing) AS ways")
    internal_nodes, metrics = save_with_metrics(
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(degree_product)
        .filter("ways > 0"),
        nodes=F.count("*"),
        busiest=max_by("node", struct("ways", xxhash64("node"))),
    )
    for endpoint in ("src", "dst"):
        valid_endpoints = broadcast_if_small(
            internal_nodes.selectExpr(f"node AS {endpoint}"), metrics["nodes"]
        )
        edges = edges.join(valid_endpoints, endpoint, "left_semi")
    return edges, metrics["busiest"]


def _label_strong_components(edges: DataFrame) -> DataFrame:
    """Return strongly connected components as ``id, label``, covering at least the nodes on a cycle.

    Nodes in one component share the same minimum ancestor and minimum descendant. Where the two
    are the same node, the component is resolved. Unresolved nodes keep only the edges between equal
    label pairs, which splits the graph into ever smaller subgraphs. The high-degree pivot sorts first,
    so one pass nearly always resolves the giant component (Slota, Rajamanickam and Madduri, 2014).
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "unsettled")
    resolved = edges.selectExpr("src AS id", "src AS label").limit(0)
    for seed in count():
        edges, pivot = _trim_acyclic_edges(edges)
        edges, metrics = checkpointer.save(edges, edges=F.count("*"))
        if not metrics["edges"]:
            break
        label_pairs = _propagate_min_labels(edges, pivot, seed)
        is_resolved = expr("label.ancestor = label.descendant")
        resolved = resolved.union(
            label_pairs.filter(is_resolved).select("id", "label.ancestor")
        )
        edges = _with_endpoint_labels(edges, label_pairs.filter(~is_resolved))
        edges = edges.filter("src_label = dst_label").select("src", "dst")
    return resolved


def find_rank_traps(graph: LinkGraph) -> DataFrame:
    """Return each page's strongly connected component as ``name, component, component_size, is_trap``.

    A trap is a component with at least two pages and no outgoing edges, so it accumulates rank.
    """
    members = _label_all_nodes(graph, _label_strong_components(graph.edges))
    non_sink_components = (
        _with_endpoint_labels(graph.edges, members)
        .filter("src_label != dst_label")
        .selectExpr("src_label AS label", "true AS leaks")
        .distinct()
    )
    components = _summarize_components(members).join(
        non_sink_components, "label", "left"
    )
    return salted_join(members, components, ["label"], "id").selectExpr(
        "name",
        "component",
        "component_size",
        "component_size > 1 AND leaks IS NULL AS is_trap",
    )
