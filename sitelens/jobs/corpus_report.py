"""Report the most frequent links and word bigrams in page files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from sitelens.operators import corpus
from sitelens.plans.counting import top_counts_per_group
from sitelens.plans.lineage import materialize
from sitelens.sources.exports import write_topk
from sitelens.sources.files import scan_lines

# The item kind ranked by each list. Every link is both outgoing and incoming, and both lists
# count links by target; ``corpus.top_linking_pages`` ranks by source instead.
REPORT_ITEM_COLUMNS = {
    "outgoing_links": "link",
    "incoming_links": "link",
    "top_bigrams": "bigram",
}


def report_top_counts(
    spark: SparkSession, pattern: str, output: str, k: int = corpus.TOP_K
) -> DataFrame:
    """Write each top-k list to ``<output>/<list>.txt`` and return ``list_name, position, item, n``.

    The input files are read once for all lists. A rerun overwrites the three outputs. If the pattern's
    base directory does not exist, an error is raised instead.
    """
    # Ranking takes multiple passes, so materialize the lines to avoid rereading many small files.
    lines = materialize(scan_lines(spark, pattern).select("line"))
    items = corpus.corpus_items(lines, "link", "bigram")
    counts = items.groupBy("kind", "item").agg(count("*").alias("n"))
    top_k_df = top_counts_per_group(items, counts, ["kind"], "item", k)
    ranked_rows = sorted(top_k_df.collect(), key=lambda row: row.position)
    for name, kind in REPORT_ITEM_COLUMNS.items():
        ranking = [(row.item, row.n) for row in ranked_rows if row.kind == kind]
        write_topk(spark, ranking, f"{output}/{name}.txt")
    list_names = array(
        *(when(col("kind") == kind, name) for name, kind in REPORT_ITEM_COLUMNS.items())
    )
    return top_k_df.select(
        explode(array_compact(list_names)).alias("list_name"), "position", "item", "n"
    )
