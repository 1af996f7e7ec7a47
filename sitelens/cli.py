"""Command-line interface with one subcommand per job.

CLI arguments are derived from each command's signature. Parameters with defaults become options.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from sitelens.jobs import (
    archive,
    corpus_report,
    databases,
    link_report,
    log_to_model,
    models,
    normalization,
    request_handling,
    request_logging,
    resumable_pagerank,
    upserts,
)
from sitelens.operators import clients, corpus, handlers, income, links, pagerank
from sitelens.queries.catalog import QUERIES
from sitelens.session import session_builder
from sitelens.sources import files
from sitelens.sources.brokers import open_topic
from sitelens.sources.database import Database
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import read_table, stream_table, table_path
from sitelens.streaming import exchange, monitors, pages, requests, sessions, topic
from sitelens.streaming.catalog import STREAMS

# A command with a parameter of this type gets the database options.
DatabaseFactory = Callable[[str], Database]

# Larger confusion matrices are written to the output but not printed.
_MAX_PRINTED_CELLS = 50 * 50


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _database(url: str, jdbc_class: str, connections: int) -> Database:
    """Build a ``Database``, reading credentials from the environment to keep them out of process lists."""
    env_vars = {"user": "SITELENS_DB_USER", "password": "SITELENS_DB_PASSWORD"}
    options = {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
    return Database(
        url, options | ({"driver": jdbc_class} if jdbc_class else {}), connections
    )


def _read_clients(
    spark: SparkSession, source: str, connect: DatabaseFactory
) -> DataFrame:
    if source.startswith("jdbc:"):
        return databases.extract_clients(spark, connect(source))
    return models.read_clients(spark, source)


def _print_evaluation(evaluation: models.Evaluation) -> None:
    if evaluation.accuracy is None:
        print("There is nothing to evaluate.")
        return
    print(f"Test accuracy: {evaluation.accuracy:.4f}")
    if (
        evaluation.confusion is not None
        and evaluation.confusion.count() <= _MAX_PRINTED_CELLS
    ):
        matrix = evaluation.confusion.groupBy("true_label").pivot("pred_label").sum("n")
        matrix.orderBy("true_label").show(len(matrix.columns))


def import_pages(
    spark: SparkSession, folder: str, data_dir: str, prefix: str = ""
) -> None:
    """Import a folder of .html files into the web_pages table of a data folder."""
    observation = Observation()
    files.scan_pages(spark, folder, prefix, observation).write.parquet(
        table_path(data_dir, "web_pages")
    )
    print(f"Unreadable pages: {observation.get['unreadable']}")


def import_objects(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Import a folder of served files into the bucket_objects table of a data folder."""
    # Sort by name so that selective lookups can skip unrelated Parquet pages.
    objects = (
        files.scan_objects(spark, folder)
        .select("name", "content")
        .sortWithinPartitions("name")
    )
    objects.write.parquet(table_path(data_dir, "bucket_objects"))


def analyze_links(
    spark: SparkSession, folder: str, prefix: str = links.GRAPH_PREFIX, top: int = 10
) -> None:
    """Print degree statistics, PageRank convergence and the top pages of a folder of pages."""
    print(link_report.analyze_link_graph(spark, folder, prefix, top))


def rank_pages(
    spark: SparkSession,
    folder: str,
    output: str,
    prefix: str = links.GRAPH_PREFIX,
    damping: float = pagerank.DAMPING,
    tolerance: float = pagerank.TOLERANCE,
) -> None:
    """Write the PageRank of a folder of pages, resuming an interrupted run with the same output."""
    observation = Observation()
    is_resumed = BatchStore(spark, output).has(0)
    pages_df = files.scan_pages(spark, folder, prefix, observation)
    trace = resumable_pagerank.run_pagerank(pages_df, output, damping, tolerance)
    if not is_resumed:
        print(f"Unreadable pages: {observation.get['unreadable']}")
    for iteration, change, total in sorted(trace.collect()):
        print(f"{iteration:>3}  change {change:.6f}  rank left {total:.6f}")


def top_counts(
    spark: SparkSession, pattern: str, output: str, k: int = corpus.TOP_K
) -> None:
    """Write the top links and word bigrams of the files that match a pattern."""
    top = corpus_report.report_top_counts(spark, pattern, output, k)
    top.orderBy("list_name", "position").show(
        len(corpus_report.REPORT_ITEM_COLUMNS) * k, truncate=False
    )


def handle_requests(
    spark: SparkSession, data_dir: str, output: str, profile: str = "basic"
) -> None:
    """Apply a handler profile's rules to every request in the log."""
    log, objects = _read_tables(spark, data_dir, "request_log", "bucket_objects")
    decisions = request_handling.handle_requests(
        log, objects, handlers.PROFILES[profile], output
    )
    decisions.groupBy("status").count().orderBy("status").show()


def log_requests(spark: SparkSession, data_dir: str, output: str) -> None:
    """Append the raw log to the requests table, the failures table and the denied topic."""
    log, objects = _read_tables(spark, data_dir, "request_log", "bucket_objects")
    request_logging.log_requests(log, objects, BatchStore(spark, output))


def normalize(spark: SparkSession, data_dir: str, logged: str, output: str) -> None:
    """Split the requests that log-requests wrote into address, client and request tables."""
    requests = BatchStore(spark, logged).read(request_logging.REQUESTS)
    normalization.normalize_requests(
        requests, read_table(spark, data_dir, "income_ranges"), output
    )


def export_requests(
    spark: SparkSession,
    logged: str,
    url: str,
    connect: DatabaseFactory,
    first_batch: int = 0,
) -> None:
    """Append the requests and failures that log-requests wrote to a JDBC database."""
    databases.export_requests(BatchStore(spark, logged), connect(url), first_batch)


def export_clients(
    spark: SparkSession, data_dir: str, url: str, connect: DatabaseFactory
) -> None:
    """Append the three client tables to a JDBC database."""
    tables = _read_tables(spark, data_dir, "site_clients", "ips", "client_requests")
    databases.load_clients(connect(url), *tables)


def merge_addresses(spark: SparkSession, data_dir: str, output: str) -> None:
    """Upsert the log's IP addresses and client-reported countries into the IP directory."""
    upserts.merge_addresses(
        *_read_tables(spark, data_dir, "ips", "request_log"), BatchStore(spark, output)
    )


def merge_traffic(
    spark: SparkSession, data_dir: str, output: str, since: str = "", until: str = ""
) -> None:
    """Incrementally merge the log's unprocessed requests into the daily traffic table."""
    log = read_table(spark, data_dir, "request_log")
    date_range = (date.fromisoformat(day) if day else None for day in (since, until))
    upserts.merge_daily_traffic(log, BatchStore(spark, output), *date_range)


def archive_requests(spark: SparkSession, data_dir: str, output: str) -> None:
    """Append the log's new requests to a daily archive, compact it and print the unreferenced folders."""
    request_archive = archive.archive_requests(
        read_table(spark, data_dir, "request_log"), output
    )
    for folder in request_archive.unused_pieces():
        print(folder)


def produce(
    spark: SparkSession,
    data_dir: str,
    broker: str,
    topic_name: str,
    output: str,
    partition: int = 0,
    interval: str = "",
) -> None:
    """Publish a record to a broker topic for each denied request in the log."""
    log = stream_table(spark, data_dir, "request_log")
    target = open_topic(broker, topic_name, partition)
    exchange.produce_denials(
        log, target, BatchStore(spark, output), interval or None
    ).awaitTermination()


def consume(
    spark: SparkSession, broker: str, topic_name: str, output: str, interval: str = ""
) -> None:
    """Consume a broker topic into a table, quarantining records that cannot be decoded."""
    source = open_topic(broker, topic_name)
    exchange.consume_records(
        source, BatchStore(spark, output), interval or None
    ).awaitTermination()


def subscribe(
    spark: SparkSession,
    messages: str,
    output: str,
    clock: str = "now",
    interval: str = "",
) -> None:
    """Append one line to a text log for each message on the denied topic."""
    timestamp_col = col("publish_time") if clock == "published" else None
    store = BatchStore(spark, output)
    topic.append_log(
        topic.subscribe(spark, messages), store, timestamp_col, interval or None
    ).awaitTermination()


def stream(
    spark: SparkSession, job: str, data_dir: str, output: str, interval: str = ""
) -> None:
    """Run a streaming job on the tables of a data folder, resuming from its last checkpoint."""
    STREAMS[job].start(
        data_dir, BatchStore(spark, output), interval or None
    ).awaitTermination()


def ingest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    url: str,
    connect: DatabaseFactory,
    interval: str = "",
) -> None:
    """Run the ingest stream, appending each micro-batch's requests and failures to a JDBC database."""
    log = stream_table(spark, data_dir, "request_log")
    store = BatchStore(spark, output)
    objects = read_table(spark, data_dir, "bucket_objects")
    requests.ingest_requests(
        log, objects, store, interval or None, connect(url)
    ).awaitTermination()


def compact(spark: SparkSession, table: str, output: str) -> None:
    """Compact a keyed table to its current rows so that reads skip superseded versions."""
    BatchStore(spark, output).compact(_KEYED_TABLES[table])


def predict_income(
    spark: SparkSession,
    source: str,
    output: str,
    connect: DatabaseFactory,
    model: str = "neighbours",
    neighbours: int = income.NUM_NEIGHBOURS,
) -> None:
    """Train and evaluate an income model on clients from a data folder or JDBC URL."""
    clients_df = _read_clients(spark, source, connect)
    if model == "boosting":
        _print_evaluation(models.run_income_boosting(clients_df, output))
    else:
        _print_evaluation(models.run_income_neighbours(clients_df, output, neighbours))


def predict_country(
    spark: SparkSession, source: str, output: str, connect: DatabaseFactory
) -> None:
    """Train and evaluate the country model on clients from a data folder or JDBC URL."""
    pairs = clients.ip_country_pairs(_read_clients(spark, source, connect))
    _print_evaluation(models.run_country_forest(pairs, output))


def model_from_log(
    spark: SparkSession,
    data_dir: str,
    output: str,
    neighbours: int = income.NUM_NEIGHBOURS,
) -> None:
    """Train and evaluate an income model from the raw log, skipping completed stages."""
    tables = _read_tables(
        spark, data_dir, "request_log", "bucket_objects", "income_ranges"
    )
    _print_evaluation(log_to_model.run_log_to_model(*tables, output, neighbours))


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a predefined query and show its first rows or write it to a new Parquet folder."""
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


_COMMANDS: tuple[Callable[..., None], ...] = (
    import_pages,
    import_objects,
    analyze_links,
    rank_pages,
    top_counts,
    handle_requests,
    log_requests,
    normalize,
    export_requests,
    export_clients,
    merge_addresses,
    merge_traffic,
    archive_requests,
    produce,
    consume,
    subscribe,
    stream,
    ingest,
    compact,
    predict_income,
    predict_country,
    model_from_log,
    query,
)
_KEYED_TABLES = {
    table.name: table
    for table in (
        upserts.IP_DIRECTORY,
        upserts.DAILY_TRAFFIC,
        monitors.ERROR_WINDOWS,
        monitors.ALERTS,
        pages.CORPUS_COUNTS,
        sessions.SESSIONS,
        topic.HOURLY_COUNTS,
        topic.DELIVERY_CHECKS,
    )
}
_CHOICES = {
    "profile": list(handlers.PROFILES),
    "clock": ["now", "published"],
    "model": ["neighbours", "boosting"],
    "name": list(QUERIES),
    "job": list(STREAMS),
    "table": list(_KEYED_TABLES),
}
_HELP = {
    "folder": "a folder of files, on any file system",
    "data_dir": "a folder of <table>.parquet inputs",
    "output": "where the job keeps its results",
    "logged": "the output of log-requests or of the ingest stream",
    "source": "a data folder or a JDBC URL",
    "messages": "the topic: Parquet files of deliveries, or a pattern for them",
    "broker": "kafka://host:port, or a folder that stands in for a broker",
    "topic_name": "the topic on that broker",
    "partition": "in a folder, the partition that this producer alone writes",
    "url": "a JDBC URL; set SITELENS_DB_USER and SITELENS_DB_PASSWORD if it needs them",
    "pattern": "file names, like 'site/**/*.html'",
    "prefix": "how the names of the pages start",
    "top": "how many pages to list",
    "k": "how long each list is",
    "damping": "the share of rank that follows links",
    "tolerance": "stop once the summed change is below this",
    "first_batch": "skip the batches before this one",
    "since": "the first arrival day to look at, as an ISO date",
    "until": "the last arrival day to look at, as an ISO date",
    "interval": "keep running with a micro-batch this often, like '10 minutes'",
    "neighbours": "how many neighbours vote",
}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is DatabaseFactory:
        subparser.add_argument(
            "--jdbc-class", default="", help="the JDBC class, if the URL does not tell"
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="how many to open at a time",
        )
        return
    name = parameter.name
    required = parameter.default is parameter.empty
    flag = name if required else f"--{name.replace('_', '-')}"
    help_text = "one of: %(choices)s" if name in _CHOICES else _HELP[name]
    default = None if required else parameter.default
    subparser.add_argument(
        flag,
        type=parameter.annotation,
        choices=_CHOICES.get(name),
        default=default,
        metavar=name,
        help=f"{help_text} (default: %(default)s)" if default else help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitelens", description="Web site analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    if "connections" in args:
        db_options = {name: args.pop(name) for name in ("jdbc_class", "connections")}
        args["connect"] = partial(_database, **db_options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sitelens").setLevel(logging.INFO)
    try:
        args.pop("run")(spark or session_builder().getOrCreate(), **args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"sitelens: {error}") from error
