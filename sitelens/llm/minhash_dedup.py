"""Group near-duplicate documents into classes using weighted MinHash over TF-IDF shingles.

Identical texts are deduplicated first. Two distinct texts are candidates if they share an LSH band
key, or *bucket*, and are linked if their weighted Jaccard similarity meets the threshold. The
classes cover every such link without expanding any bucket into all of its pairs:

1. Each text is compared with the most representative text, the *pivot*, of each of its buckets.
   This takes linear time and resolves nearly all buckets.
2. If a bucket still spans several classes, the texts outside the pivot's class are compared with
   every text in the bucket, at a cost of their count times the bucket size. The comparisons run in
   bounded-size tiles, which are distributed across tasks and return only links that merge classes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from sitelens.llm import frames
from sitelens.llm.arrays import Batches
from sitelens.llm.components import connected_components, min_component_labels
from sitelens.llm.shingles import pair_overlaps, tfidf_vectors, weighted_jaccard
from sitelens.llm.weighted_minhash import WeightedMinHash
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.skew import broadcast_if_small, materialize_lookup, salted_join

# Floating-point tolerance, so a similarity equal to the threshold passes in any summation order.
_EPSILON = 1e-12
_BYTES_PER_TILE_TEXT = 4 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s**rows)**bands``: by default 1 in
    2,800 at 0.8 and 1 in 120,000 at 0.85. A tile holds about ``tile_texts`` texts, or fewer if the
    texts are long.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 5
    seed: int = 0
    tile_texts: int = 512


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_band_keys(settings: MinHashConfig, batches: Batches) -> Batches:
    sampler = WeightedMinHash(settings.bands, settings.rows, settings.seed)
    for batch in batches:
        band_keys = [
            sampler.band_keys(
                np.frombuffer(features.as_py(), np.uint64),
                np.frombuffer(weights.as_py()),
            )
            for features, weights in zip(batch["features"], batch["weights"])
        ]
        metadata = batch.drop_columns(["features", "weights"])
        yield metadata.append_column(
            "buckets", pa.array(band_keys, pa.list_(pa.int64()))
        )


def _bucket_members(vectors: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the texts that could match within each bucket, with the bucket's pivot and size."""
    members = materialize(
        vectors.withColumn("bytes", length("features")).mapInArrow(
            partial(_compute_band_keys, settings),
            "id long, own double, shared double, bytes int, buckets array<long>",
        )
    ).selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
    bucket_stats = members.groupBy("bucket").agg(
        expr("min_by(id, struct(own / shared, id)) AS pivot"),
        F.min("own").alias("least_own"),
        count("*").alias("size"),
    )
    # Upper bound: all of a text's shared weight overlaps the member with the lowest unshared weight.
    max_similarity = expr("shared / (shared + own + least_own)")
    members = members.join(
        materialize_lookup(bucket_stats.filter("size > 1")), "bucket"
    )
    return members.filter(max_similarity >= settings.threshold - _EPSILON).drop(
        "own", "shared", "least_own"
    )


def _find_pivot_links(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    pivots = vectors.selectExpr(
        "id AS pivot", "own + shared AS pivot_total", "features AS pivot_features"
    )
    candidate_pairs = materialize(
        members.filter("id != pivot").select("id", "pivot").distinct()
    )
    overlap = arrow_udf(pair_overlaps, "double")(
        "features", "weights", "pivot_features"
    )
    similarity = expr("overlap / (own + shared + pivot_total - overlap)")
    return (
        salted_join(candidate_pairs, pivots, ["pivot"], "id")
        .join(vectors, "id")
        .withColumn("overlap", overlap)
        .filter(similarity >= threshold - _EPSILON)
        .selectExpr("id AS src", "pivot AS dst")
    )


def _assign_tiles(members: DataFrame, texts_per_tile: int) -> DataFrame:
    """Return ``id, label, tile``, grouping texts into tiles by the pivot of their largest bucket."""
    texts = materialize(
        members.groupBy("id", "label", "is_linked", "bytes").agg(
            expr("max_by(pivot, struct(size, bucket)) AS home")
        )
    )
    slots = greatest(col("bytes") / _BYTES_PER_TILE_TEXT, lit(1))
    tile_counts = texts.groupBy("home", "is_linked").agg(
        ceil(F.sum(slots) / texts_per_tile).alias("parts")
    )
    return texts.join(
        materialize_lookup(tile_counts), ["home", "is_linked"]
    ).selectExpr(
        "id", "label", "xxhash64(home, is_linked, pmod(xxhash64(id), parts)) AS tile"
    )


def _find_tile_links(
    members: DataFrame, vectors: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Find links between labels by comparing tile pairs with different labels in a shared bucket."""
    tiles = materialize(_assign_tiles(members, settings.tile_texts))
    bucket_tiles = materialize(
        members.select("bucket", "main", "id")
        .join(tiles, "id")
        .groupBy("bucket", "main", "tile")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"))
    )
    # Skip pairs where both tiles belong entirely to the bucket's main class.
    tile_pairs = materialize(
        bucket_tiles.filter("low != main OR high != main")
        .alias("a")
        .join(bucket_tiles.alias("b"), "bucket")
        .filter("least(a.low, b.low) < greatest(a.high, b.high)")
        .selectExpr("least(a.tile, b.tile) AS one", "greatest(a.tile, b.tile) AS other")
        .distinct()
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        is_left = np.asarray(tile_pair["tile"]) == np.asarray(tile_pair["one"])
        left = tile_pair.filter(is_left)
        right = tile_pair if is_left.all() else tile_pair.filter(~is_left)
        left_idx, right_idx = np.nonzero(
            weighted_jaccard(left, right) >= settings.threshold - _EPSILON
        )
        nodes, labels = min_component_labels(
            np.asarray(left["label"])[left_idx], np.asarray(right["label"])[right_idx]
        )
        return pa.table({"src": nodes, "dst": labels}).filter(nodes != labels)

    return (
        tile_pairs.withColumn("tile", explode(array_distinct(array("one", "other"))))
        .join(tiles, "tile")
        .join(vectors, "id")
        .groupBy("one", "other")
        .applyInArrow(compare_tiles, "src long, dst long")
    )


def _label_near_duplicates(vectors: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return ``id, label`` for each text that has a near duplicate."""
    members = materialize(_bucket_members(vectors, settings))
    labels = connected_components(
        _find_pivot_links(members, vectors, settings.threshold)
    )
    members = members.join(labels, "id", "left").withColumns(
        {"is_linked": col("label").isNotNull(), "label": coalesce("label", "id")}
    )
    buckets = members.groupBy("bucket").agg(
        expr("min(label) < max(label) AS is_mixed"),
        expr("coalesce(min(label) FILTER (WHERE id = pivot), min(label)) AS main"),
    )
    mixed_buckets, metrics = save_with_metrics(
        buckets.filter("is_mixed"), buckets=count("*")
    )
    if not metrics["buckets"]:
        return labels
    members = materialize(
        members.join(broadcast_if_small(mixed_buckets, metrics["buckets"]), "bucket")
    )
    return connected_components(
        _find_tile_links(members, vectors, settings).union(labels)
    )


def _find_duplicate_classes(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return ``digest, class_id, class_size, is_first`` for each text in a multi-document class."""
    distinct_texts = (
        docs.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumns(
            {
                "id": monotonically_increasing_id(),
                "digest": _digest(col("text")),
                "text": make_valid_utf8("text"),
            }
        )
    )
    texts, metrics = save_with_metrics(
        distinct_texts, count=count("*"), size=F.sum(octet_length("text"))
    )
    vectors = tfidf_vectors(
        texts,
        metrics["count"],
        metrics["size"] or 0,
        settings.shingle_words,
        settings.threshold - _EPSILON,
    )
    members = materialize(
        texts.drop("text")
        .join(_label_near_duplicates(materialize(vectors), settings), "id", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .withColumn("label", coalesce("label", "id"))
    )
    classes = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        expr("min_by(id, struct(doc_id IS NULL, doc_id, digest)) AS first"),
    )
    return members.join(materialize_lookup(classes), "label").selectExpr(
        "digest", "class_id", "class_size", "id = first AS is_first"
    )


def _join_duplicate_classes(
    docs: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, dict[str, Column]]:
    classes = frames.materialize_and_clean_up(
        docs.sparkSession,
        partial(_find_duplicate_classes, docs.select("doc_id", "text"), settings),
    )
    class_id = coalesce(classes["class_id"], docs["doc_id"])
    class_columns = {
        "class_id": class_id,
        "class_size": coalesce(classes["class_size"], lit(1)),
        "kept": coalesce(classes["is_first"], lit(True))
        & class_id.eqNullSafe(docs["doc_id"]),
    }
    join_condition = _digest(docs["text"]) == classes["digest"]
    return (
        docs.join(broadcast_if_small(classes, classes.count()), join_condition, "left"),
        class_columns,
    )


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept`` for each ``doc_id, text`` row of ``docs``.

    A class is a connected component of linked documents. Its id is its smallest ``doc_id``, and that
    document is marked ``kept``. Weights come from :func:`shingles.tfidf_vectors`, with identical
    texts counted once and near duplicates roughly once, so duplicates stay similar regardless of
    how many there are.

    Identical texts, including empty ones, always share a class. Each null text forms its own class.
    Null ids sort last. Duplicate rows get identical results, and empty input returns no rows.
    """
    joined, class_columns = _join_duplicate_classes(docs, settings)
    return joined.select(
        docs["doc_id"], *(column.alias(name) for name, column in class_columns.items())
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per class of :func:`near_duplicate_classes`, preserving all columns."""
    joined, class_columns = _join_duplicate_classes(docs, settings)
    singletons = joined.filter(class_columns["class_size"] == 1).select(docs["*"])
    representatives = joined.filter(
        class_columns["kept"] & (class_columns["class_size"] > 1)
    ).select(docs["*"])
    return singletons.union(representatives.dropDuplicates(["text"]))
