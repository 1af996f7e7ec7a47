"""Counts of links, words and word bigrams over ``name, line`` rows.

Items never span lines. Every occurrence is counted, including duplicates, self-links, unknown
targets and markup. Counts are aggregated map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
)

from sitelens.functions import text
from sitelens.plans.counting import top_counts_per_group
from sitelens.plans.ordering import top_k

TOP_K = 5


def split_lines(df: DataFrame, column: str = "html") -> DataFrame:
    """Explode a text column into one row per ``line`` and drop the original column."""
    return df.withColumn("line", explode(text.lines(col(column)))).drop(column)


def tokenize(lines: DataFrame) -> DataFrame:
    """Add a ``words`` array with the tokens of each line."""
    return lines.withColumn("words", text.words(col("line")))


def bigrams(tokens: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``bigram`` row per pair of adjacent ``words``, retaining ``keep_cols``."""
    pairs = tokens.select(*keep_cols, inline(text.adjacent_pairs(col("words"))))
    return pairs.select(*keep_cols, concat_ws(" ", "first", "second").alias("bigram"))


def corpus_items(lines: DataFrame, *kinds: str) -> DataFrame:
    """Return ``kind, item`` per occurrence of the given kinds ('link', 'word', 'bigram') in one pass."""

    def pad_to_pairs(items: Column) -> Column:
        return arrays_zip(
            items.alias("first"), lit([]).cast("array<string>").alias("second")
        )

    # Concatenate pairs only after exploding them, as ``transform`` would disable code generation.
    pairs_by_kind = {
        "link": pad_to_pairs(text.links(col("line"))),
        "word": pad_to_pairs(col("words")),
        "bigram": text.adjacent_pairs(col("words")),
    }
    kind_structs = [
        struct(lit(kind).alias("kind"), pairs_by_kind[kind].alias("parts"))
        for kind in kinds
    ]
    return (
        tokenize(lines)
        .select(inline(array(*kind_structs)))
        .select("kind", inline("parts"))
        .select("kind", concat_ws(" ", "first", "second").alias("item"))
    )


def occurrences(pages: DataFrame, items: Column, item_col: str) -> DataFrame:
    """Explode each page's array of items into rows of ``name``, the item, ``n`` and ``pages``.

    Summed per item, ``n`` gives its occurrence count and ``pages`` its document frequency. Items
    are deduplicated within each page's array, which avoids a shuffle by item and page.
    """
    stack_expr = (
        "stack(2, items, 1L, 0L, array_distinct(items), 0L, 1L) AS (items, n, pages)"
    )
    per_page = pages.select("name", items.alias("items")).selectExpr("name", stack_expr)
    return per_page.select("name", explode("items").alias(item_col), "n", "pages")


def link_counts(lines: DataFrame) -> DataFrame:
    """Return ``link, n``: the occurrence count of each raw link value."""
    links = lines.select(explode(text.links(col("line"))).alias("link"))
    return links.groupBy("link").agg(count("*").alias("n"))


def word_counts(pages: DataFrame) -> DataFrame:
    """Return ``word, n, pages``: each word's count and document frequency in ``name, html`` rows."""
    words = occurrences(pages, text.words(col("html")), "word")
    return words.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("pages").alias("pages")
    )


def bigram_counts(lines: DataFrame, *group: str) -> DataFrame:
    """Return ``bigram, n``, counted over the whole corpus or by the ``group`` columns."""
    return (
        bigrams(tokenize(lines), *group)
        .groupBy(*group, "bigram")
        .agg(count("*").alias("n"))
    )


def top_incoming_links(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``position, link, n`` for the ``k`` most linked targets, ties in code point order."""
    return top_k(link_counts(lines), [desc("n"), "link"], k)


def top_linking_pages(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``position, name, n`` for the top ``k`` pages by outlinks, ties in code point order."""
    per_page = lines.groupBy("name").agg(
        F.sum(size(text.links(col("line")))).alias("n")
    )
    return top_k(per_page.filter("n > 0"), [desc("n"), "name"], k)


def top_bigrams(lines: DataFrame, *group: str, k: int = TOP_K) -> DataFrame:
    """Return ``position, bigram, n`` for the ``k`` most frequent bigrams, overall or per group."""
    counts = bigram_counts(lines, *group)
    if group:
        top_counts = top_counts_per_group(
            bigrams(tokenize(lines), *group), counts, group, "bigram", k
        )
    else:
        top_counts = top_k(counts, [desc("n"), "bigram"], k)
    return top_counts.select(*group, "position", "bigram", "n")
