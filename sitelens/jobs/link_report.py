"""Build a link graph report from a folder of pages."""

from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession

from sitelens.operators import degrees, links, pagerank
from sitelens.plans.lineage import materialize
from sitelens.sources.files import scan_pages


@dataclass(frozen=True)
class LinkReport:
    """Degree statistics, the rank change per PageRank iteration, and the top-ranked pages.

    ``unreadable`` pages are treated as having no links, so a high count makes the ranks unreliable.
    """

    out_degree: dict[str, float]
    in_degree: dict[str, float]
    changes: list[float]
    top: dict[str, float]
    unreadable: int

    def rows(self) -> list[tuple[str, str, float]]:
        """Return the report as ``section, item, value`` rows."""
        sections = {
            "out_degree": self.out_degree,
            "in_degree": self.in_degree,
            "change": dict(enumerate(self.changes, 1)),
            "top": self.top,
        }
        return [
            (section, str(item), float(value))
            for section, values in sections.items()
            for item, value in values.items()
        ]

    def __str__(self) -> str:
        lines = [f"{'Degrees':<10}{'out':>12}{'in':>12}"]
        for name, value in self.out_degree.items():
            lines.append(f"  {name:<8}{value:>12.2f}{self.in_degree[name]:>12.2f}")
        lines += ["", "Change per iteration"]
        lines += [
            f"  {iteration:>3}  {change:.6f}"
            for iteration, change in enumerate(self.changes, 1)
        ]
        lines += ["", "Highest PageRank"]
        lines += [f"  {rank:.6f}  {name}" for name, rank in self.top.items()]
        if self.unreadable:
            lines += ["", f"Unreadable pages: {self.unreadable}"]
        return "\n".join(lines)


def analyze_link_graph(
    spark: SparkSession, folder: str, prefix: str = links.GRAPH_PREFIX, top_n: int = 10
) -> LinkReport:
    """Build the link graph report in one scan of the page files. Raises if there are no pages."""
    scan_metrics = Observation()
    graph = links.build_graph(
        materialize(
            links.extract_link_targets(scan_pages(spark, folder, prefix, scan_metrics))
        )
    )
    statistics = degrees.degree_stats(
        degrees.page_degrees(graph.nodes, graph.edges, "id")
    )
    stats_by_direction = {
        row[0]: dict(zip(statistics.columns[1:], row[1:]))
        for row in statistics.collect()
    }
    ranking = pagerank.pagerank(graph)
    top_ranks = {
        page.name: page.rank
        for page in sorted(pagerank.get_top_pages(ranking.ranks, top_n).collect())
    }
    unreadable_count = scan_metrics.get["unreadable"]
    return LinkReport(
        stats_by_direction["out"],
        stats_by_direction["in"],
        ranking.changes,
        top_ranks,
        unreadable_count,
    )
