"""Streaming jobs that incrementally update corpus counts and the link graph. Each page must arrive once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators import corpus, degrees, links
from sitelens.plans.lineage import materialize
from sitelens.plans.skew import prefilter_by_keys
from sitelens.sources.store import Batch, BatchStore, Table
from sitelens.streaming.runner import start_aggregate_sink, start_batch_sink

CORPUS_COUNTS = Table(
    "corpus_counts", "kind string, item string, n bigint", key=("kind", "item")
)
NODES = Table("nodes", "name string")
EDGES = Table("edges", "src string, dst string")
# Links whose target page had not yet arrived when the source page was processed.
EARLY_LINKS = Table("early_links", "src string, dst string")


def count_corpus(
    files: DataFrame, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain a running count of each link and bigram in ``CORPUS_COUNTS``."""
    items = corpus.corpus_items(
        corpus.split_lines(links.select_pages(files)), "link", "bigram"
    )
    counts = items.groupBy(*CORPUS_COUNTS.key).agg(count("*").alias("n"))
    return start_aggregate_sink(counts, store, CORPUS_COUNTS, "update", interval)


def _read_pending_links(store: BatchStore) -> DataFrame:
    return store.read(EARLY_LINKS).join(
        store.read(NODES).toDF("dst"), "dst", "left_anti"
    )


def grow_link_graph(
    files: DataFrame,
    store: BatchStore,
    prefix: str = links.GRAPH_PREFIX,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``NODES`` and ``EDGES``, writing each edge once both of its pages have arrived.

    Scans of ``NODES`` and ``EARLY_LINKS`` are prefiltered by the micro-batch's join keys. Both tables
    are compacted periodically, which sorts them for data skipping and removes the links that have
    been resolved to edges.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        pages = materialize(batch_df)
        new_nodes = batch.write(NODES, pages)
        candidates = links.build_candidate_edges(pages).filter(
            links.is_page_name(col("dst"), prefix)
        )
        existing_nodes = store.read(NODES)
        early_links = store.read(EARLY_LINKS)
        if store.batches():
            existing_nodes = prefilter_by_keys(
                existing_nodes, candidates.selectExpr("dst AS name")
            )
            early_links = prefilter_by_keys(early_links, new_nodes.toDF("dst"))
        known_targets = existing_nodes.union(new_nodes).selectExpr(
            "name AS dst", "true AS known"
        )
        candidates = materialize(candidates.join(known_targets, "dst", "left"))
        resolved_links = early_links.join(new_nodes.toDF("dst"), "dst", "left_semi")
        batch.write(
            EDGES, candidates.filter("known").drop("known").unionByName(resolved_links)
        )
        batch.write(EARLY_LINKS, candidates.filter("known IS NULL"))

    def compact_if_needed(_: int) -> None:
        if store.is_overgrown(NODES):
            store.compact(NODES, store.read(NODES).orderBy("name"))
        if store.is_overgrown(EARLY_LINKS, EDGES):
            store.compact(EARLY_LINKS, _read_pending_links(store).orderBy("dst"))

    link_targets = links.extract_link_targets(links.select_pages(files, prefix))
    return start_batch_sink(
        link_targets, store, write_batch, interval, then=compact_if_needed
    )


def read_graph_status(store: BatchStore) -> DataFrame:
    """Return ``name, out_degree, in_degree, waiting_links`` for each ingested page."""
    pending_counts = (
        _read_pending_links(store).groupBy("src").count().toDF("name", "waiting_links")
    )
    page_degrees = degrees.page_degrees(store.read(NODES), store.read(EDGES))
    return page_degrees.join(pending_counts, "name", "left").fillna(0)
