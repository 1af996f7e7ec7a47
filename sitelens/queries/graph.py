"""Queries on the link graph of the ``.html`` pages under ``graph/``."""

from pyspark.sql import DataFrame, SparkSession

from sitelens.jobs.resumable_pagerank import run_pagerank
from sitelens.operators import components, degrees, depth, links, sketches, traffic
from sitelens.operators import pagerank as ranking
from sitelens.plans.lineage import scratch_path
from sitelens.sources.tables import read_table


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.select_pages(
        read_table(spark, data_dir, "web_pages"), links.GRAPH_PREFIX
    )


def _load_graph(spark: SparkSession, data_dir: str) -> links.LinkGraph:
    return links.build_graph(links.extract_link_targets(_read_pages(spark, data_dir)))


def _load_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.count_page_visits(read_table(spark, data_dir, "request_log"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each stored file, with their position in the file."""
    return links.extract_links(read_table(spark, data_dir, "web_pages"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated edges between known pages, excluding self-links."""
    return links.link_edges(_read_pages(spark, data_dir))


def page_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted outgoing and incoming adjacency lists for each page."""
    return links.build_adjacency_lists(
        _read_pages(spark, data_dir), link_edges(spark, data_dir)
    )


def page_adjacency_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists in chunks of 1,000 names, for hubs whose list is too large for one row."""
    return links.build_adjacency_chunks(link_edges(spark, data_dir))


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's out-degree and in-degree, counting distinct neighbours."""
    return degrees.page_degrees(
        _read_pages(spark, data_dir), link_edges(spark, data_dir)
    )


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, mean, median and quintiles of in-degree and out-degree."""
    return degrees.degree_stats(page_degrees(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page count and cumulative share of pages for each degree."""
    return degrees.degree_distribution(page_degrees(spark, data_dir))


def degree_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and quintiles of the degrees using a sketch."""
    return sketches.estimate_degree_quantiles(page_degrees(spark, data_dir))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's links by category: edges, self-links, unknown targets and duplicates."""
    return links.link_audit(_read_pages(spark, data_dir))


def broken_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal link targets with no stored file, and count their links and referring pages."""
    return links.broken_link_targets(read_table(spark, data_dir, "web_pages"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page."""
    return ranking.pagerank(_load_graph(spark, data_dir)).ranks.drop("weight")


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages with the highest PageRank."""
    return ranking.get_top_pages(pagerank(spark, data_dir))


def pagerank_resumable_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resumable PageRank and return the total rank change and rank sum for each iteration."""
    return run_pagerank(_read_pages(spark, data_dir), scratch_path(spark, "pagerank"))


def traffic_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with teleport probabilities proportional to request counts."""
    return ranking.pagerank(
        _load_graph(spark, data_dir), _load_page_visits(spark, data_dir)
    ).ranks


def rank_versus_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PageRank to request counts to find high-rank, low-traffic pages and vice versa."""
    return ranking.compare_rank_to_traffic(
        pagerank(spark, data_dir), _load_page_visits(spark, data_dir)
    )


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weakly_connected_components(_load_graph(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, flagging multi-page ones with no outgoing edges as rank traps."""
    return components.find_rank_traps(_load_graph(spark, data_dir))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the nearest page with traffic."""
    return depth.link_depth(
        _load_graph(spark, data_dir), _load_page_visits(spark, data_dir)
    )
