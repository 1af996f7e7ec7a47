import uuid

import pytest
from pyspark.sql import SparkSession

from sitelens.plans import lineage
from tests import odd_tables
from tests.support import data_dir

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Thousands of tiny jobs run faster without the JVM's optimizing (C2) compiler.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Results must be in UTC even in a time zone with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _count_rows_written(node) -> int:
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        _count_rows_written(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.fixture
def shuffled_rows(settings, monkeypatch):
    """Run an operator and count shuffle records written by its result and materialized intermediates."""
    settings({"spark.sql.adaptive.enabled": "false"})
    captured_dfs = []
    original_write_and_read = lineage._write_and_read

    def spy_write_and_read(df, path):
        captured_dfs.append(df)
        return original_write_and_read(df, path)

    def count_shuffled_rows(operator, *args) -> int:
        captured_dfs.clear()
        captured_dfs.append(operator(*args))
        for df in captured_dfs:
            df.collect()
        return sum(
            _count_rows_written(df._jdf.queryExecution().executedPlan())
            for df in captured_dfs
        )

    monkeypatch.setattr(lineage, "_write_and_read", spy_write_and_read)
    return count_shuffled_rows
