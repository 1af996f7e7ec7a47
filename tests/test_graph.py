"""Tests comparing the link graph algorithms with known or brute-force results."""

import random

import pytest

from sitelens.jobs import resumable_pagerank
from sitelens.operators import components, degrees, depth, links, pagerank
from sitelens.plans import lineage, skew
from sitelens.plans.lineage import IterationCheckpointer
from sitelens.sources.store import Batch, BatchStore
from tests.support import assert_same_rows, make_linked_pages, rows, table

FIVE_PAGE_SITE = {"A": ["B", "C"], "B": ["C"], "C": ["A", "D"], "D": [], "E": []}


def make_pages_df(spark, site):
    return table(spark, "web_pages", make_linked_pages(site))


def make_graph(spark, site):
    return links.build_graph(links.extract_link_targets(make_pages_df(spark, site)))


def generate_site(seed: int, num_pages: int, num_edges: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    site = {f"p{i}": [] for i in range(num_pages)}
    for source, target in zip(
        rng.choices(list(site), k=num_edges), rng.choices(list(site), k=num_edges)
    ):
        site[source].append(target)
    return site


def compute_shortest_distances(site, start) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for page in queue:
        for target in site[page]:
            if target not in distances:
                distances[target] = distances[page] + 1
                queue.append(target)
    return distances


@pytest.fixture
def stored_steps(monkeypatch):
    """Return a list that records one entry per iteration checkpoint."""
    calls = []
    original_store = IterationCheckpointer.store
    monkeypatch.setattr(
        IterationCheckpointer,
        "store",
        lambda self, state: calls.append(1) or original_store(self, state),
    )
    return calls


@pytest.mark.parametrize(
    "site, iterations, ranks",
    [
        ({"A": ["B"], "B": ["C"], "C": ["A"]}, 1, [1 / 3] * 3),
        ({"A": [], "B": []}, 2, [0.075, 0.075]),
        ({"A": ["B", "B", "A", "b"], "B": []}, 3, [0.075, 0.13875]),
        (
            FIVE_PAGE_SITE,
            10,
            [0.081983727, 0.065088216, 0.120968831, 0.081983727, 0.03],
        ),
    ],
)
def test_pagerank_does_not_redistribute_dangling_node_rank(
    spark, site, iterations, ranks
):
    result = pagerank.pagerank(make_graph(spark, site))
    assert len(result.changes) == iterations
    assert [rank for _, _, rank in rows(result.ranks)] == pytest.approx(ranks, abs=1e-9)


def test_pagerank_distributes_rank_evenly_from_high_out_degree_page(spark):
    leaves = [f"p{i}" for i in range(2500)]
    result = pagerank.pagerank(
        make_graph(spark, {"map": leaves, **dict.fromkeys(leaves, [])})
    )
    base_rank = 0.15 / 2501
    expected = [base_rank] + [base_rank + 0.85 * base_rank / 2500] * 2500
    assert [rank for _, _, rank in rows(result.ranks)] == pytest.approx(
        expected, rel=1e-9
    )


def test_pagerank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank.pagerank(make_graph(spark, FIVE_PAGE_SITE), damping=1)


def test_top_pages_ignore_floating_point_noise(spark):
    rank_rows = [("b", 0.1 + 0.2), ("a", 0.3), ("z", 0.4), ("c", 0.0)]
    ranks = spark.createDataFrame(rank_rows, ["name", "rank"])
    assert [name for _, name, _ in rows(pagerank.get_top_pages(ranks))] == [
        "z",
        "a",
        "b",
        "c",
    ]


def test_interrupted_pagerank_resumes_from_last_iteration(spark, tmp_path, monkeypatch):
    pages = make_pages_df(spark, FIVE_PAGE_SITE)
    output_dir = str(tmp_path / "run")
    original_write = Batch.write
    store = BatchStore(spark, output_dir)

    def fail_in_fourth_iteration(batch, *args):
        result = original_write(batch, *args)
        if store.has(3):
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "write", fail_in_fourth_iteration)
        resumable_pagerank.run_pagerank(pages, output_dir)
    assert store.batches() == [0, 1, 2, 3]

    trace = rows(resumable_pagerank.run_pagerank(pages.limit(0), output_dir))
    uninterrupted = pagerank.pagerank(make_graph(spark, FIVE_PAGE_SITE))
    assert [change for _, change, _ in trace] == pytest.approx(uninterrupted.changes)
    assert trace[-1][2] == pytest.approx(0.380024501)
    assert_same_rows(
        rows(spark.read.parquet(f"{output_dir}/ranks")),
        rows(uninterrupted.ranks.drop("weight")),
    )
    assert_same_rows(rows(resumable_pagerank.run_pagerank(pages, output_dir)), trace)
    with pytest.raises(FileExistsError, match="was begun with"):
        resumable_pagerank.run_pagerank(pages, output_dir, damping=0.5)


def test_degree_quantiles_are_interpolated(spark):
    pages = make_pages_df(spark, FIVE_PAGE_SITE)
    statistics = degrees.degree_stats(
        degrees.page_degrees(pages, links.link_edges(pages))
    )
    expected = [
        ("in", 0, 2, 1.0, 1.0, 0.8, 1.0, 1.0, 1.2),
        ("out", 0, 2, 1.0, 1.0, 0.0, 0.6, 1.4, 2.0),
    ]
    assert_same_rows(rows(statistics), expected)


def test_adjacency_chunks_concatenate_to_full_adjacency_list(spark):
    site = {"hub": [], **{f"p{i}": ["hub"] for i in range(25)}}
    chunks = links.build_adjacency_chunks(
        links.link_edges(make_pages_df(spark, site)), size=10
    )
    hub_chunks = [
        neighbours for name, _, _, neighbours in rows(chunks) if name == "hub"
    ]
    assert [len(chunk) for chunk in hub_chunks] == [10, 10, 5]
    assert sum(hub_chunks, ()) == tuple(sorted(set(site) - {"hub"}))


@pytest.mark.parametrize("seed, edges", [(1, 150), (2, 330)])
def test_components_rank_traps_and_depth_match_brute_force(spark, seed, edges):
    site = generate_site(seed, 200, edges)
    site |= {
        "x": ["y"],
        "y": ["x", "u"],
        "u": ["v"],
        "v": ["w"],
        "w": ["u"],
        "t": ["x", "p0"],
    }
    graph = make_graph(spark, site)
    distances = {page: compute_shortest_distances(site, page) for page in site}

    undirected = {
        page: site[page] + [other for other in site if page in site[other]]
        for page in site
    }
    weak_components = {
        page: compute_shortest_distances(undirected, page) for page in site
    }
    expected = [
        (page, min(component), len(component))
        for page, component in weak_components.items()
    ]
    assert_same_rows(rows(components.weakly_connected_components(graph)), expected)

    strong_components = {
        page: [other for other in distances[page] if page in distances[other]]
        for page in site
    }
    expected = [
        (page, min(scc), len(scc), 1 < len(scc) == len(distances[page]))
        for page, scc in strong_components.items()
    ]
    assert_same_rows(rows(components.find_rank_traps(graph)), expected)

    entry_pages = ["t", "p1", "p10", "p2", "p77"]
    entry_distances = {
        page: [(distances[e][page], e) for e in entry_pages if page in distances[e]]
        for page in site
    }
    depths = depth.link_depth(
        graph, spark.createDataFrame(zip([*entry_pages, "no page"]), "name string")
    )
    assert_same_rows(
        rows(depths),
        [(page, *min(d, default=(None, None))) for page, d in entry_distances.items()],
    )


def test_strong_components_respect_broadcast_row_limit(spark, monkeypatch):
    graph = make_graph(spark, FIVE_PAGE_SITE)
    plans = []
    original_write_and_read = lineage._write_and_read

    def capture_plan_and_checkpoint(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_and_read(df, path)

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(lineage, "_write_and_read", capture_plan_and_checkpoint)
    labels = components._label_strong_components(graph.edges)
    assert rows(labels.groupBy("label").count().select("count")) == [(3,)]
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_long_chains_and_cycles_converge_in_few_iterations(spark, stored_steps):
    size = 1000
    site = {f"c{i:04}": [f"c{i + 1:04}"] for i in range(size)}
    site |= {f"r{i:04}": [f"r{(i + 1) % size:04}"] for i in range(size)}
    graph = make_graph(spark, site)

    depths = depth.link_depth(graph, spark.createDataFrame([("c0000",)], "name string"))
    assert [row[1] for row in rows(depths)] == [*range(size), *[None] * size]
    weak_components = {
        row[1:] for row in rows(components.weakly_connected_components(graph))
    }
    assert weak_components == {("c0000", size), ("r0000", size)}
    expected = [
        (page, page, 1, False) if page < "r" else (page, "r0000", size, True)
        for page in site
    ]
    assert rows(components.find_rank_traps(graph)) == expected
    assert len(stored_steps) < size / 5


def test_link_depth_converges_in_few_iterations_with_bidirectional_pagination(
    spark, stored_steps
):
    size = 1000
    site = {
        f"list{n:04}": [f"list{n - 1:04}", f"list{n + 1:04}", f"post{n:04}", "home"]
        for n in range(size)
    }
    site |= {f"post{n:04}": [f"list{n:04}", "home"] for n in range(size)} | {
        "home": ["list0000"]
    }
    depths = depth.link_depth(
        make_graph(spark, site), spark.createDataFrame([("home",)], "name string")
    )
    assert [row[1] for row in rows(depths)] == [*range(size + 1), *range(2, size + 2)]
    assert len(stored_steps) < 40
