"""Replay a request log against a handler profile and write all of that handler's outputs."""

from pyspark.sql import DataFrame

from sitelens.operators import audit, handlers, messages
from sitelens.plans.lineage import materialize
from sitelens.sources.store import Table, new_output
from sitelens.sources.tables import SCHEMAS

TOPIC = Table("forbidden_messages", SCHEMAS["forbidden_messages"])
AUDIT_LOG = Table("audit_log", "value string", format="text")


def _classify_log(
    log: DataFrame, objects: DataFrame, profile: handlers.HandlerProfile
) -> DataFrame:
    extra_columns = ["ts"] if profile.keeps_audit_log else []
    if "zone" in profile.reports:
        extra_columns.append(handlers.zone().alias("zone"))
    if profile.inspects_content:
        objects = handlers.prefilter_objects(log, objects, profile)
    requests = handlers.deduplicate_requests(
        log, *extra_columns, *handlers.DECISION_COLUMNS
    )
    return handlers.classify_requests(requests, objects, profile)


def handle_requests(
    log: DataFrame, objects: DataFrame, profile: handlers.HandlerProfile, output: str
) -> DataFrame:
    """Write the decisions and denial messages to the new folder ``output``; return the decisions.

    Decisions contain ``request_id`` and the columns in ``profile.reports``. The serverless handler
    also writes its audit log to ``output``.
    """
    classified = _classify_log(log, objects, profile)
    decisions_table = Table(
        "decisions", classified.select("request_id", *profile.reports).schema.toDDL()
    )
    with new_output(log.sparkSession, output) as batch:
        if profile.keeps_audit_log:
            classified = materialize(classified)
            batch.write(AUDIT_LOG, audit.audit_lines(audit.audit_events(classified)))
        batch.write(decisions_table, classified)
        batch.write(
            TOPIC, messages.to_deliveries(handlers.build_forbidden_events(log, profile))
        )
    return decisions_table.read(log.sparkSession, output)


def write_audit_log(log: DataFrame, objects: DataFrame, output: str) -> DataFrame:
    """Write only the serverless handler's audit log, as JSON lines, and return its events."""
    events = audit.audit_events(
        materialize(_classify_log(log, objects, handlers.FUNCTION_PROFILE))
    )
    with new_output(log.sparkSession, output) as batch:
        batch.write(AUDIT_LOG, audit.audit_lines(events))
    return events
