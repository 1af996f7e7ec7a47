"""Mix sources according to target weights, with word-level precision.

A source whose word budget exceeds its size is repeated for as many full epochs as fit. The remaining
budget is filled from its documents in random order, truncated at the exact word. Only ids and sizes
are sorted: this yields one cutoff per source, and each document's allocation is determined by
comparing its sort key with that cutoff.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from sitelens.llm.units import WORD_PATTERN
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.ordering import with_position, with_exclusive_prefix_sum
from sitelens.plans.skew import materialize_lookup

# Adds an integer ``weight`` column to a DataFrame of ``source, source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, int], default: int = 0
) -> WeightFunction:
    """Return a function that assigns weights by source name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def round_robin_weights(*weights: int) -> WeightFunction:
    """Return a function that cycles ``weights`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_position(sources, [asc_nulls_last("source")], "weight")
        return indexed.withColumn(
            "weight", lit(list(weights))[col("weight") % len(weights)]
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, capped at ``max_epochs`` per source."""

    weigh: WeightFunction
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def _size(docs: DataFrame) -> Column:
    return coalesce(regexp_count(docs["text"], lit(WORD_PATTERN)), lit(0)).cast("long")


def _key(docs: DataFrame, config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), docs["doc_id"], docs["text"])


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source, source_size, target``, allocating by weight and redistributing any excess.

    Sources with the lowest size-to-weight ratio reach their cap first. Assuming that a prefix of
    that order is capped gives a words-per-weight rate for the remaining sources. The actual rate is
    the maximum over all prefixes.
    """
    sources, totals = save_with_metrics(
        config.weigh(
            materialize(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        ),
        size=coalesce(F.sum("source_size"), lit(0)),
        weight=coalesce(F.sum("weight"), lit(0)),
    )
    ordered = sources.filter("weight > 0").withColumn(
        "room", expr("source_size / weight")
    )
    for col_name in ("source_size", "weight"):
        ordered = with_exclusive_prefix_sum(
            ordered, ["room", "source"], col_name, f"{col_name}_before"
        )
    remaining_words = config.volume * totals["size"] - float(config.max_epochs) * col(
        "source_size_before"
    )
    words_per_weight = (
        ordered.agg(
            F.max(remaining_words / (totals["weight"] - col("weight_before")))
        ).first()[0]
        or 0.0
    )
    target = least(
        float(config.max_epochs) * col("source_size"), words_per_weight * col("weight")
    )
    return sources.select("source", "source_size", target.alias("target"))


def _join_by_source(df: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join ``df`` to a lookup with one row per source; return the result and the materialized lookup."""
    sources = materialize_lookup(sources.withColumnRenamed("source", "of_source"))
    return df.join(sources, df["source"].eqNullSafe(sources["of_source"])), sources


def _compute_epoch_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's full ``epochs``, and the ``cut_key, cut_words`` that end its partial epoch."""
    sources = (
        with_exclusive_prefix_sum(
            _compute_source_targets(doc_sizes, config),
            ["source"],
            "source_size",
            "origin",
        )
        .selectExpr(
            "*",
            "bigint(round(target)) AS budget",
            "greatest(source_size, 1) AS epoch_size",
        )
        .selectExpr(
            "*",
            "budget DIV epoch_size AS epochs",
            "origin + budget % epoch_size AS cut",
        )
    )
    by_key = doc_sizes.filter("size > 0").groupBy("source", "key")
    by_key = materialize(
        by_key.agg(F.sum("size").alias("size"), count("*").alias("copies"))
    )
    key_offsets, sources = _join_by_source(
        with_exclusive_prefix_sum(by_key, ["source", "key"], "size", "before"), sources
    )
    columns = ["of_source AS source", "source_size", "target", "epochs"]
    cutoffs = key_offsets.filter("before <= cut AND cut < before + size").selectExpr(
        *columns, "key AS cut_key", "(cut - before) DIV copies AS cut_words"
    )
    empty_sources = sources.filter("source_size = 0").selectExpr(*columns)
    return cutoffs.unionByName(empty_sources, allowMissingColumns=True)


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    columns = _key(docs, config).alias("key"), _size(docs).alias("size")
    return materialize(docs.select("doc_id", "source", *columns))


def _partial_epoch_words(cutoffs: DataFrame, key: Column, size: Column) -> Column:
    """Return the number of words a document contributes to its source's partial epoch."""
    return (
        when(key < cutoffs["cut_key"], size)
        .when(key == cutoffs["cut_key"], cutoffs["cut_words"])
        .otherwise(0)
    )


def allocate(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source`` per ``doc_id, text, source`` row.

    ``size`` is the document's word count, ``target`` is the source's target word count, and ``taken``
    is the number of words sampled from the document across all epochs. Per source, ``taken`` sums
    to ``target`` rounded to an integer.

    A null text has size 0 and a null source is treated as its own source. The order depends only on
    ``seed``, id and text, so results are deterministic. Duplicate rows get the same allocation; if
    the cutoff falls on them, each is rounded down by less than one word. Empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    joined, cutoffs = _join_by_source(
        doc_sizes, _compute_epoch_cutoffs(doc_sizes, config)
    )
    allocated_words = expr("epochs * size") + _partial_epoch_words(
        cutoffs, col("key"), col("size")
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the corpus defined by :func:`allocate`, emitting each row once per epoch it contributes to.

    Adds or replaces ``epoch`` (zero-based) and ``n_words``. The document at a source's cutoff is
    truncated after its last allocated word. Documents with no words are dropped.
    """
    sized_docs = docs.drop("epoch").withColumn("n_words", _size(docs))
    joined, cutoffs = _join_by_source(
        sized_docs,
        _compute_epoch_cutoffs(_compute_document_sizes(docs, config), config),
    )
    size = col("row.n_words")
    text = col("row.text")
    partial_words = _partial_epoch_words(
        cutoffs, _key(sized_docs, config), sized_docs["n_words"]
    )
    words_per_epoch = array_append(
        array_repeat(sized_docs["n_words"], cutoffs["epochs"].cast("int")),
        partial_words,
    )
    truncated_text = array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, col("share").cast("int")), ""
    )
    return (
        joined.select(
            struct(sized_docs["*"]).alias("row"),
            posexplode(words_per_epoch).alias("epoch", "share"),
        )
        .filter("share > 0")
        .select(
            col("row")
            .withField(
                "text", when(col("share") < size, truncated_text).otherwise(text)
            )
            .withField("n_words", col("share"))
            .alias("row"),
            "epoch",
        )
        .select("row.*", "epoch")
    )
