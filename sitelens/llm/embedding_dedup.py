"""Cluster near-duplicate embeddings using spherical-cap filters.

Identical vectors are deduplicated into one *point*. Points are joined on the IDs of the filters they
pass, without shuffling their embeddings. Filters with the same minimum-rank point are merged into one
*cell*, so a cluster is verified a few times rather than once per filter. Large cells are split into
tiles, and each tile pair is compared with one matrix multiplication. A pair of points is counted only
in its first shared cell, so tasks emit link counts and a spanning forest instead of every pair.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from sitelens.llm import arrays, frames
from sitelens.llm.arrays import Batches
from sitelens.llm.cap_filters import CapFilters
from sitelens.llm.components import connected_components, min_component_labels
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.skew import broadcast_if_small

_DECODE_BATCH_SIZE = 1024
_COMPARE_BATCH_SIZE = 128
_DENSE_COLUMNS = 2048

_IS_USABLE = "exists(embedding, x -> x != 0) AND forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"


def _group_by_dimension(points: pa.RecordBatch) -> Batches:
    lengths = np.asarray(points["embedding"].value_lengths())
    return (points.filter(lengths == length) for length in np.unique(lengths))


def _unit_vectors(points: pa.RecordBatch) -> np.ndarray:
    matrix = np.array(points["embedding"].flatten(), np.float64).reshape(
        len(points), -1
    )
    # Rescale first so that squaring extreme values does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_filters(filters: CapFilters, batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _DECODE_BATCH_SIZE):
            for points in _group_by_dimension(batch.slice(offset, _DECODE_BATCH_SIZE)):
                rows, filter_ids = filters.passed(_unit_vectors(points))
                yield points.select(["id", "rank"]).take(rows).append_column(
                    "filter", pa.array(filter_ids)
                )


def _share_earlier_cell(points: pa.RecordBatch) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a cell ordered before their current one."""
    cells = np.asarray(points["cells"].flatten())
    rows = arrays.row_indices(np.asarray(points["cells"].value_lengths()))
    is_earlier = cells < np.asarray(points["cell"])[rows]
    unique_cells, columns = np.unique(cells[is_earlier], return_inverse=True)
    rows = rows[is_earlier]
    shares_cell = np.zeros((len(points), len(points)), bool)
    for offset in range(0, len(unique_cells), _DENSE_COLUMNS):
        in_chunk = (columns >= offset) & (columns < offset + _DENSE_COLUMNS)
        membership = np.zeros(
            (len(points), min(_DENSE_COLUMNS, len(unique_cells) - offset)), np.float32
        )
        membership[rows[in_chunk], columns[in_chunk] - offset] = 1
        shares_cell |= membership @ membership.T > 0
    return shares_cell


def _verify_candidates(threshold: float, batches: Batches) -> Batches:
    """Verify candidates with one matrix multiplication per large tile pair or batch of small ones."""
    tile_pair_batches = arrays.rebatch_by_key(batches, "meeting", _COMPARE_BATCH_SIZE)
    for points in chain.from_iterable(map(_group_by_dimension, tile_pair_batches)):
        ids, copies, tiles, tile_a, tile_b = arrays.columns_to_numpy(
            points, "id", "copies", "tile", "one", "other"
        )
        vectors = _unit_vectors(points)
        adjacency = vectors @ vectors.T >= threshold
        for key in (np.asarray(points["cell"]), tile_a, tile_b):
            adjacency &= np.equal.outer(key, key)
        adjacency &= np.not_equal.outer(tiles, tiles) | (tile_a == tile_b)
        adjacency = np.triu(adjacency, 1)
        linked_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(linked_rows, linked_rows)] & ~_share_earlier_cell(
            points.take(linked_rows)
        )
        rows, roots = min_component_labels(*np.nonzero(adjacency))
        link_counts = (adjacency | adjacency.T)[rows] @ copies[linked_rows]
        yield pa.record_batch(
            {
                "src": ids[linked_rows[rows]],
                "dst": ids[linked_rows[roots]],
                "links": link_counts,
            }
        )


def _assign_cells(points: DataFrame, filters: CapFilters) -> DataFrame:
    """Return ``id, cells``. A filter's cell ID is the minimum rank of the points that pass it."""
    ranked = points.select("id", xxhash64("embedding").alias("rank"), "embedding")
    hits = materialize(
        ranked.mapInArrow(
            partial(_assign_filters, filters), "id long, rank long, filter long"
        )
    )
    filter_cells = hits.groupBy("filter").agg(
        F.min("rank").alias("cell"), count("*").alias("size")
    )
    members = hits.join(materialize(filter_cells.filter("size > 1")), "filter")
    return members.groupBy("id").agg(collect_set("cell").alias("cells"))


def _find_verified_links(
    points: DataFrame, cells: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return ``src, dst, links``: a point, its local component root, and its partial link count."""
    cell_col = explode("cells").alias("cell")
    tile_count = ceil(count("*") / tile_size).alias("tiles")
    large_cells, metrics = save_with_metrics(
        cells.select(cell_col).groupBy("cell").agg(tile_count).filter("tiles > 1"),
        cells=count("*"),
    )
    return (
        points.join(cells, "id")
        .select("id", "copies", "embedding", "cells", cell_col)
        .join(broadcast_if_small(large_cells, metrics["cells"]), "cell", "left")
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(id), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(tile, partner) AS one", "greatest(tile, partner) AS other"
        )
        .withColumn("meeting", xxhash64("cell", "one", "other"))
        .drop("tiles", "partner")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(
            partial(_verify_candidates, threshold), "src long, dst long, links long"
        )
    )


def _cluster_vectors(
    rows: DataFrame, threshold: float, recall: float, tile_size: int, seed: int
) -> DataFrame:
    # Use two independent hashes as the join key to rejoin duplicates without shuffling embeddings.
    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    points, metrics = save_with_metrics(
        rows.filter(_IS_USABLE)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumns({"id": monotonically_increasing_id(), "digest": digest}),
        count=count("*"),
    )
    filters = CapFilters.design(metrics["count"], threshold, recall, seed)
    links = materialize(
        _find_verified_links(
            points, materialize(_assign_cells(points, filters)), threshold, tile_size
        )
    )
    members = materialize(
        points.drop("embedding")
        .join(
            links.groupBy(col("src").alias("id")).agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .join(connected_components(links.filter("src != dst")), "id", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(label, id) AS label",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    components = materialize(
        members.groupBy("label").agg(F.min("first").alias("component_id"))
    )
    return (
        rows.select(
            "vec_id", expr(_IS_USABLE).alias("is_usable"), digest.alias("digest")
        )
        .join(members.join(components, "label"), "digest", "left")
        .selectExpr(
            "vec_id",
            "if(is_usable, n_links, 0) AS n_links",
            "if(is_usable, component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tile_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is at
    least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the minimum ID in the connected component, and ``kept`` marks the row with that ID.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked. Duplicate rows are linked to each other. Null IDs sort
    last. Empty input returns no rows.

    Computing exact link counts is quadratic in the number of distinct vectors in a dense cluster. The
    work is distributed across tasks in tiles of about ``tile_size`` vectors.
    """
    # Adding zero normalizes -0.0 to 0.0, as groupBy does. Floats are not upcast until comparison.
    rows = vectors.select(
        "vec_id", expr("transform(embedding, x -> x + 0F) AS embedding")
    )
    return frames.materialize_and_clean_up(
        rows.sparkSession,
        partial(_cluster_vectors, rows, threshold, recall, tile_size, seed),
    )
