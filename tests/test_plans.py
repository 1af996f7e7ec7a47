"""Tests for the physical plan properties required to scale to large inputs."""

import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when

from sitelens.jobs.request_handling import handle_requests
from sitelens.operators import clients, handlers, links, pagerank
from sitelens.plans import lineage, ordering, skew
from sitelens.queries import clients_sql, graph_sql, streams_sql
from sitelens.queries.catalog import QUERIES
from sitelens.sources.tables import read_table
from tests.support import assert_matches_sql, rows

# These settings make Spark plan a few thousand rows as it would a terabyte-scale input.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark, settings):
    """Return a skewed ``id, key`` DataFrame in which a third of the rows have key 0."""
    settings(LARGE_INPUT_CONF)
    return spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id)")
    )


def test_object_lookup_uses_skew_join_for_hot_key(skewed, plan):
    requests = skewed.selectExpr(
        "xxhash64(id) AS request_id", "string(key) AS object_key"
    )
    objects = skewed.selectExpr("string(id) AS name", "binary('x') AS content")
    assert "skew=true" in plan(handlers.lookup_objects(requests, objects))


def test_only_requested_content_is_shuffled(spark, skewed, plan):
    objects = lineage.materialize(
        skewed.selectExpr("string(id) AS name", "binary('x') AS content")
    )
    requests = spark.range(3000).selectExpr(
        "id AS request_id", "string(id) AS object_key"
    )
    plan_above_scan = plan(handlers.attach_content(requests, objects)).split(
        "content:binary"
    )[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_scan.rsplit("Exchange", 1)[1]
    )


def test_small_batch_pushes_filter_down_to_object_scan(spark, skewed, plan):
    objects = lineage.materialize(
        skewed.selectExpr("string(id) AS name", "binary('x') AS content")
    )
    requests = spark.range(1).selectExpr("id AS request_id", "'77' AS object_key")
    assert "EqualTo(name,77)" in plan(handlers.attach_content(requests, objects))


def test_zonal_handler_does_not_read_object_content(spark, odd_dir, tmp_path):
    log, objects = (
        read_table(spark, odd_dir, name) for name in ("request_log", "bucket_objects")
    )
    objects = objects.withColumn("content", expr("binary(raise_error(name))"))
    decisions = handle_requests(
        log, objects, handlers.ZONAL_PROFILE, str(tmp_path / "out")
    )
    assert decisions.columns == ["request_id", "zone", "status", "reason"]


def test_link_edges_use_skew_join_for_hot_target(skewed, plan):
    pages = skewed.selectExpr(
        "md5(string(id)) name", """concat('href="', md5(string(key)), '"') html"""
    )
    assert "skew=true" in plan(links.link_edges(pages))


def test_client_profiles_use_skew_join_for_shared_ip(skewed, plan):
    clients_df = skewed.selectExpr(
        "xxhash64(id) AS client_id",
        "'' AS gender",
        "1 AS age",
        "1 AS income_range_id",
        "key AS ip_id",
    )
    ips_df = skewed.selectExpr("id AS ip_id", "'a' AS client_ip", "'b' AS country")
    assert "skew=true" in plan(clients.client_profiles(clients_df, ips_df))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined = skew.salted_join(skewed, skewed.groupBy("key").count(), ["key"], "id")
    assert rows(joined.groupBy(col("count").alias("size")).count()) == [
        (1, 60_000),
        (30_000, 30_000),
    ]
    partition_sizes = joined.groupBy(spark_partition_id()).agg(F.count("count"))
    assert max(size for _, size in rows(partition_sizes)) < 4000


def test_pagerank_edges_are_balanced_and_shuffled_only_once(skewed):
    edges = skewed.selectExpr("key AS src", "(id + 1) % 90000 AS dst")
    state = pagerank.build_initial_state(links.LinkGraph(skewed.select("id"), edges))
    partitioned = pagerank._partition_edges(edges, state, tasks=64).persist()
    try:
        assert (
            max(
                size
                for _, size in rows(partitioned.groupBy(spark_partition_id()).count())
            )
            < 6000
        )
        next_state = pagerank._compute_next_state(state, partitioned, pagerank.DAMPING)
        plan_text = (
            next_state._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("InMemoryTableScan")[0]
        )
        assert "Exchange" not in plan_text.split("SortMergeJoin")[-1]
    finally:
        partitioned.unpersist()


def test_positions_and_prefix_sums_span_range_partitions(skewed):
    sorted_rows = sorted((key, row_id) for row_id, key in rows(skewed))
    numbered = ordering.with_position(skewed, ["key", "id"], "position")
    assert rows(numbered.select("position", "key", "id")) == [
        (i, *row) for i, row in enumerate(sorted_rows)
    ]
    prefix_sums = ordering.with_exclusive_prefix_sum(
        skewed, ["key", "id"], "id", "before"
    )
    expected = accumulate((row_id for _, row_id in sorted_rows), initial=0)
    assert rows(prefix_sums.select("key", "id", "before")) == [
        (*row, n) for row, n in zip(sorted_rows, expected)
    ]


def test_last_value_forward_fills_across_all_null_partitions(skewed):
    sparse_value = when(col("id") % 20_000 == 7, col("id"))
    filled = ordering.with_last_value(skewed.select("id"), ["id"], sparse_value, "last")
    assert rows(filled) == [
        (n, n - (n - 7) % 20_000 if n >= 7 else None) for n in range(90_000)
    ]


@pytest.mark.parametrize(
    "count, broadcasts", [(10, True), (skew.MAX_BROADCAST_ROWS + 1, False)]
)
def test_broadcasts_only_within_row_limit(skewed, plan, count, broadcasts):
    joined = skewed.join(
        skew.broadcast_if_small(skewed.select("id").filter("id < 10"), count), "id"
    )
    assert ("Broadcast" in plan(joined)) == broadcasts


def test_deduplication_partition_size_stays_bounded_as_log_grows(
    spark, monkeypatch, plan
):
    def materialize_log(request_count: int):
        ids = spark.range(2 * request_count, numPartitions=2)
        return lineage.materialize(
            ids.selectExpr(f"xxhash64(id % {request_count}) AS request_id", "'/' path")
        )

    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", 16 << 10)
    cores = spark.sparkContext.defaultParallelism
    for request_count in (2000 * cores, 8000 * cores):
        deduplicated = handlers.deduplicate_requests(
            materialize_log(request_count), "path"
        )
        partition_sizes = [
            size for _, size in rows(deduplicated.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == request_count and max(partition_sizes) < 1500
    _, pre_shuffle_plan = plan(deduplicated).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def test_top_k_per_group_applies_limit_before_shuffle(skewed, plan):
    top_k = ordering.top_k_per_group(skewed, ["key"], ["id"], 2)
    assert re.search("WindowGroupLimit.*Partial", plan(top_k))


def test_scans_push_down_filters_and_prune_columns(spark, shared_dir, settings, plan):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    missing_plan = plan(QUERIES["missing_objects"](spark, shared_dir))
    assert (
        "EqualTo(method,GET)" in missing_plan
        and "content" not in missing_plan
        and "x_age" not in missing_plan
    )
    edges_plan = plan(QUERIES["link_edges"](spark, shared_dir))
    assert (
        "StringStartsWith(name,graph/)" in edges_plan
        and edges_plan.count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "bigram_counts",
        "word_counts",
        "link_audit",
        "broken_link_targets",
        "handler_status_comparison",
        "daily_status_report",
        "deny_list_evasion",
    ],
)
def test_large_scans_stay_in_the_jvm_and_use_equi_joins(
    spark, shared_dir, settings, plan, name
):
    settings(LARGE_INPUT_CONF)
    disallowed_operators = "Python|Cartesian|NestedLoop|SinglePartition|Broadcast"
    assert not re.search(disallowed_operators, plan(QUERIES[name](spark, shared_dir)))


def test_checkpoint_dir_retains_only_latest_iteration(spark):
    checkpointer = lineage.IterationCheckpointer(spark, "loop")
    for size in (3, 4):
        state, metrics = checkpointer.save(spark.range(size), total=F.sum("id"))
    assert metrics == {"total": 6} and state.count() == 4
    checkpoints = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "sitelens-*/loop-*/*"
    )
    assert [path.name for path in checkpoints] == ["1"]


@pytest.mark.parametrize(
    "name, statements",
    [
        ("pagerank", graph_sql),
        ("link_depth", graph_sql),
        ("ip_country_codes", clients_sql),
        ("visitor_sessions_stream", streams_sql),
    ],
)
def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, odd_dir, monkeypatch, name, statements
):
    context = spark.sparkContext._jsc
    write_and_read = lineage._write_and_read

    def write_and_simulate_executor_loss(*args):
        materialized = write_and_read(*args)
        context.env().mapOutputTracker().removeOutputsOnExecutor(
            context.env().executorId()
        )
        for rdd_id in list(context.getPersistentRDDs()):
            context.env().blockManager().master().removeRdd(rdd_id, True)
        return materialized

    monkeypatch.setattr(lineage, "_write_and_read", write_and_simulate_executor_loss)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), getattr(statements, name.upper()), odd_dir
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage._get_scratch_base_dir(SimpleNamespace(sparkContext=context, conf={}))
