"""PageRank that checkpoints every iteration so that an interrupted run can resume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sitelens.operators import links, pagerank
from sitelens.plans.lineage import materialize
from sitelens.sources import filesystem
from sitelens.sources.store import BatchStore, Table

# Batch 0 holds the graph and the initial state; batch n holds the state after iteration n.
NODES = Table("nodes", "id bigint, name string")
EDGES = Table("edges", "src bigint, dst bigint")
STATE = Table(
    "state",
    "iteration int, id bigint, out_degree bigint, weight double, rank double, change double",
)


def _write_initial_state(store: BatchStore, pages: DataFrame) -> None:
    graph = links.build_graph(materialize(links.extract_link_targets(pages)))
    initial_state = pagerank.build_initial_state(graph).selectExpr(
        "*", "0 AS iteration", "double(NULL) AS change"
    )
    with store.new_batch(0) as batch:
        batch.write(NODES, graph.nodes)
        batch.write(EDGES, graph.edges)
        batch.write(STATE, initial_state)


def run_pagerank(
    pages: DataFrame,
    output: str,
    damping: float = pagerank.DAMPING,
    tolerance: float = pagerank.TOLERANCE,
) -> DataFrame:
    """Write page ranks to ``<output>/ranks`` and return ``iteration, total_change, rank_sum``.

    A rerun with the same ``output`` resumes from the last completed iteration without rereading
    the pages. Resuming with a different damping factor or tolerance raises an error.
    """
    spark = pages.sparkSession
    filesystem.record_or_validate_parameters(
        spark, output, damping=damping, tolerance=tolerance
    )
    store = BatchStore(spark, output)
    if not store.has(0):
        _write_initial_state(store, pages)

    def checkpoint_state(state: DataFrame) -> DataFrame:
        iteration = store.batches()[-1] + 1
        with store.new_batch(iteration) as batch:
            batch.write(STATE, state.withColumn("iteration", lit(iteration)))
        return store.read(STATE, [iteration])

    ranks_path = f"{output}/ranks"
    if not filesystem.is_published(spark, ranks_path):
        state = store.read(STATE, store.batches()[-1:])
        total_change = state.agg(F.sum("change")).first()[0]
        if total_change is None or total_change >= tolerance:
            state, _ = pagerank.iterate_until_converged(
                state, store.read(EDGES, [0]), checkpoint_state, damping, tolerance
            )
        with filesystem.publishing(spark, ranks_path) as staging_dir:
            store.read(NODES, [0]).join(state, "id").select(
                "name", "rank"
            ).write.parquet(staging_dir)
    return (
        store.read(STATE, store.batches()[1:])
        .groupBy("iteration")
        .agg(F.sum("change").alias("total_change"), F.sum("rank").alias("rank_sum"))
    )
