"""Registry of the streaming jobs and their input tables, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sitelens.jobs.models import ensure_country_model
from sitelens.operators.clients import client_profiles, ip_country_pairs
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import read_table, stream_table
from sitelens.streaming import monitors, pages, requests, sessions, topic


@dataclass(frozen=True)
class StreamJob:
    """A function that starts a query from streaming (``followed``) and static (``fixed``) tables and a store."""

    function: Callable[..., StreamingQuery]
    followed: tuple[str, ...]
    fixed: tuple[str, ...] = ()

    def start(
        self, data_dir: str, store: BatchStore, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on the input tables in ``data_dir``."""
        streaming_dfs = [
            stream_table(store.spark, data_dir, name) for name in self.followed
        ]
        static_dfs = [read_table(store.spark, data_dir, name) for name in self.fixed]
        return self.function(*streaming_dfs, *static_dfs, store, interval=interval)


def _train_and_score(
    log: DataFrame,
    clients: DataFrame,
    ips: DataFrame,
    store: BatchStore,
    interval: str | None,
) -> StreamingQuery:
    """Train or load the country model and start scoring requests.

    The model is saved alongside the scores, so predictions stay consistent across restarts.
    """
    training_pairs = ip_country_pairs(client_profiles(clients, ips))
    model = ensure_country_model(training_pairs, f"{store.root}/model")
    return requests.score_countries(log, model, store, interval)


_LOG = ("request_log",)
_DELIVERIES = ("forbidden_messages",)
_PAGES = ("web_pages",)

STREAMS = {
    "ingest": StreamJob(requests.ingest_requests, _LOG, ("bucket_objects",)),
    "lookup": StreamJob(requests.attach_objects, _LOG, ("bucket_objects",)),
    "score": StreamJob(_train_and_score, _LOG, ("site_clients", "ips")),
    "publish": StreamJob(topic.publish_events, _LOG),
    "messages": StreamJob(topic.tabulate_messages, _DELIVERIES),
    "quarantine": StreamJob(topic.quarantine_bad_messages, _DELIVERIES),
    "denials": StreamJob(topic.count_hourly, _DELIVERIES),
    "deliveries": StreamJob(topic.check_deliveries, _LOG + _DELIVERIES),
    "errors": StreamJob(monitors.watch_storage_errors, _LOG),
    "offenders": StreamJob(monitors.alert_repeat_offenders, _LOG),
    "hitters": StreamJob(monitors.track_heavy_hitters, _LOG),
    "sessions": StreamJob(sessions.track_sessions, _LOG),
    "corpus": StreamJob(pages.count_corpus, _PAGES),
    "graph": StreamJob(pages.grow_link_graph, _PAGES),
}
