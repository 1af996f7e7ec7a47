"""Connected components of the near-duplicate graph."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sitelens.llm import arrays
from sitelens.llm.arrays import Batches
from sitelens.plans.lineage import materialize, save_with_metrics


def min_component_labels(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the minimum node id in each node's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _label_partition(batches: Batches) -> Batches:
    if batches := list(batches):
        nodes, labels = min_component_labels(
            *arrays.columns_to_numpy(pa.concat_batches(batches), "src", "dst")
        )
        yield pa.record_batch({"id": nodes, "label": labels})


def connected_components(edges: DataFrame, max_local_edges: int = 0) -> DataFrame:
    """Return ``id, label`` for each node in the ``src, dst`` edges. A label is a node of that component.

    Each iteration contracts every node into its first neighbour in a random order, shrinking the graph
    by a constant factor (Bögeholz, Brand and Todor, 2020), until no edges remain. To save iterations,
    a single task finishes once at most ``max_local_edges`` remain, using about 100 bytes per edge.
    """
    contractions = []
    for seed in count():
        edges, metrics = save_with_metrics(
            edges.select("src", "dst"), links=F.count("*")
        )
        if metrics["links"] <= max_local_edges:
            break
        candidate_labels = edges.selectExpr(
            "stack(4, src, src, src, dst, dst, dst, dst, src) AS (id, label)"
        )
        representative = expr(f"min_by(label, xxhash64({seed}, label)) AS label")
        contractions.append(
            materialize(candidate_labels.groupBy("id").agg(representative))
        )
        edges = (
            edges.join(contractions[-1].toDF("src", "one"), "src")
            .join(contractions[-1].toDF("dst", "other"), "dst")
            .filter("one != other")
            .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
            .distinct()
        )
    if metrics["links"]:
        labels = materialize(
            edges.coalesce(1).mapInArrow(_label_partition, "id long, label long")
        )
    else:
        labels = contractions.pop() if contractions else edges.toDF("id", "label")
    for contraction in reversed(contractions):
        joined = contraction.join(labels.toDF("label", "final"), "label", "left")
        labels = materialize(joined.selectExpr("id", "coalesce(final, label) AS label"))
    return labels
