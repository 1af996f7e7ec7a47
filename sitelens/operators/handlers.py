"""The decision logic of the site's four request handlers, as operators on a request log.

The handlers share one ordered list of rules, configured per handler by a :class:`HandlerProfile`.
Classifying a request needs only its own row and an object lookup, so it also works on streams.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from sitelens.functions import headers, times, urls
from sitelens.plans.skew import distinct_rows, prefilter_by_keys, salted_join

# Countries whose requests are denied.
DENIED_COUNTRIES = (
    "North Korea",
    "Iran",
    "Cuba",
    "Myanmar",
    "Syria",
    "Iraq",
    "Libya",
    "Zimbabwe",
    "Sudan",
)
# Methods recorded by the logging handler. HEAD and unknown methods are not logged.
LOGGED_HTTP_METHODS = (
    "GET",
    "POST",
    "PUT",
    "DELETE",
    "PATCH",
    "OPTIONS",
    "CONNECT",
    "TRACE",
)
# Log columns that determine the response status.
DECISION_COLUMNS = ("method", "path", "query", "x_country", "storage_error")
# Log columns used to build a denial message.
DENIAL_COLUMNS = ("ts", "method", "path", "query", "x_country")
# Object key prefix for the ``file`` query parameter.
FILE_PREFIX = "webdir/"

_OBJECT_COLUMNS = ("found", "size_bytes", "is_text")


class HttpResponse(NamedTuple):
    """An HTTP status code and its fixed response text."""

    status: int | None
    reason: str | None


@dataclass(frozen=True)
class HandlerProfile:
    """Configuration for how a handler parses and responds to requests.

    With ``parses_url``, the handler decodes the path, accepts a ``file`` query parameter at the
    root and serves only text. Otherwise it uses the raw path and query as the object key and
    serves any content. ``reports`` lists the output columns for its decisions.
    """

    name: str
    parses_url: bool = False
    keeps_audit_log: bool = False
    trims_country: bool = False
    answers_health_checks: bool = False
    reports: tuple[str, ...] = ("object_key", "status", "reason")
    denied_countries: tuple[str, ...] = DENIED_COUNTRIES
    unsupported: HttpResponse = HttpResponse(501, "501 Not Implemented")
    denied: HttpResponse = HttpResponse(400, "Permission Denied")
    storage_failure: HttpResponse = HttpResponse(500, "Internal Server Error")

    def country(self) -> Column:
        """Return the client-supplied country header, or '' if it is missing."""
        header = col("x_country")
        return (
            headers.header_text(header)
            if self.trims_country
            else coalesce(header, lit(""))
        )

    def path(self) -> Column:
        """Return the path as this handler parses and reports it."""
        return urls.percent_decode(col("path")) if self.parses_url else target()

    def object_key(self) -> Column:
        """Return the requested object key, or null if a required ``file`` parameter is missing."""
        key = urls.strip_leading_slashes(self.path())
        if not self.parses_url:
            return key
        file_param_key = concat(
            lit(FILE_PREFIX), urls.first_query_param(col("query"), "file")
        )
        return when(self.path().isin("/", ""), file_param_key).otherwise(key)

    def is_health_check(self) -> Column:
        """Return whether the handler treats the request as a load balancer health check."""
        return (
            lit(self.answers_health_checks)
            & is_supported_method()
            & target().isin("/", "")
        )

    def is_denied(self) -> Column:
        """Return whether the request matches the deny rule and no earlier rule."""
        in_denylist = self.country().isin(*self.denied_countries)
        return is_supported_method() & ~self.is_health_check() & in_denylist

    def reaches_store(self) -> Column:
        """Return whether the response depends on the requested object."""
        return (
            is_supported_method()
            & ~self.is_health_check()
            & ~self.is_denied()
            & ~has_storage_error()
        )

    @property
    def inspects_content(self) -> bool:
        """Whether the handler needs an object's content as well as its name."""
        return self.parses_url or "content_bytes" in self.reports


FUNCTION_PROFILE = HandlerProfile("function", parses_url=True, keeps_audit_log=True)
BASIC_PROFILE = HandlerProfile(
    "basic",
    reports=("object_key", "status", "reason", "content_bytes"),
    storage_failure=HttpResponse(None, None),
)
LOGGED_PROFILE = HandlerProfile(
    "logged",
    trims_country=True,
    unsupported=HttpResponse(501, "Not Implemented"),
    denied=HttpResponse(400, "Forbidden Country"),
    storage_failure=HttpResponse(500, "Storage Error"),
)
ZONAL_PROFILE = HandlerProfile(
    "zonal",
    answers_health_checks=True,
    reports=("zone", "status", "reason"),
    denied=HttpResponse(403, "Permission Denied"),
)
PROFILES = {
    profile.name: profile
    for profile in (FUNCTION_PROFILE, BASIC_PROFILE, LOGGED_PROFILE, ZONAL_PROFILE)
}


def target() -> Column:
    """Return the request target: the raw path with its query string."""
    return urls.request_target(col("path"), col("query"))


def is_supported_method() -> Column:
    """Return whether the method is GET, the only one the handlers support."""
    return col("method") == "GET"


def is_logged() -> Column:
    """Return whether the logging handler records the request."""
    return col("method").isin(*LOGGED_HTTP_METHODS)


def has_storage_error() -> Column:
    """Return whether the object store read fails for the request, treating null as false."""
    return col("storage_error").eqNullSafe(True)


def zone() -> Column:
    """Return the last segment of the server's zone path, or 'unknown' if the zone lookup failed."""
    return coalesce(substring_index("zone_path", "/", -1), lit("unknown"))


def _denied_by_any(profiles: Iterable[HandlerProfile]) -> Column:
    return reduce(or_, (profile.is_denied() for profile in profiles))


def deduplicate_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and the given columns, keeping one row per request.

    Rows with the same id are exact duplicates, so only the selected columns need to be shuffled.
    """
    return distinct_rows(log.select("request_id", *columns), "request_id")


def parse_requests(log: DataFrame) -> DataFrame:
    """Add typed ``country, gender, age, income`` and ``time_of_day, requested_file``."""
    return log.withColumns(
        {
            "country": LOGGED_PROFILE.country(),
            "gender": headers.header_text(col("x_gender")),
            "age": headers.header_integer(col("x_age")),
            "income": headers.header_integer(col("x_income")),
            "time_of_day": col("ts"),
            "requested_file": target(),
        }
    )


def prefilter_objects(
    log: DataFrame, objects: DataFrame, profile: HandlerProfile
) -> DataFrame:
    """Filter objects to a superset of those needed to classify the log; exact for a small log."""
    return prefilter_by_keys(
        objects,
        log.filter(profile.reaches_store()).select(profile.object_key().alias("name")),
    )


def lookup_objects(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Join the object metadata ``found, size_bytes, is_text`` on ``object_key``.

    Only columns used downstream are read and shuffled. Both sides reach the join through a
    plain shuffle, so adaptive query execution can split skewed keys.
    """
    object_metadata = objects.select(
        col("name").alias("object_key"),
        lit(True).alias("found"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        is_valid_utf8(col("content").cast("string")).alias("is_text"),
    )
    return requests.join(object_metadata, "object_key", "left").fillna({"found": False})


def attach_content(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each request to its object's ``content`` on ``object_key`` and add a ``found`` flag.

    Unrequested objects are filtered out before any shuffle. Requests for a hot object are small
    to shuffle but produce a very large output, so the join key is salted.
    """
    requested_objects = prefilter_by_keys(
        objects, requests.select(col("object_key").alias("name"))
    )
    contents = requested_objects.select(col("name").alias("object_key"), "content")
    joined = salted_join(requests, contents, ["object_key"], "request_id", "left")
    return joined.withColumn("found", col("content").isNotNull())


def map_outcome(mapping: dict[str, int | str | None]) -> Column:
    """Look up a classified request's ``outcome`` in ``mapping``, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(entries), col("outcome"))


def _with_decision(enriched: DataFrame, profile: HandlerProfile) -> DataFrame:
    """Add the ``outcome``, ``status`` and ``reason`` of the first matching rule."""
    key = col("object_key")
    parses_url = lit(profile.parses_url)
    rules = {
        "unsupported": (~is_supported_method(), profile.unsupported),
        "health_check": (profile.is_health_check(), HttpResponse(200, "OK")),
        "denied": (profile.is_denied(), profile.denied),
        "no_file": (key.isNull(), HttpResponse(400, "No file specified")),
        "storage_error": (has_storage_error(), profile.storage_failure),
        "not_found": (~col("found"), HttpResponse(404, "404 Not Found")),
        "not_text": (parses_url & ~col("is_text"), profile.storage_failure),
        "served": (lit(True), HttpResponse(200, None)),
    }
    outcome = coalesce(
        *(when(condition, name) for name, (condition, _) in rules.items())
    )
    status = map_outcome(
        {name: response.status for name, (_, response) in rules.items()}
    )
    reason = map_outcome(
        {name: response.reason for name, (_, response) in rules.items()}
    )
    reason_includes_key = parses_url & (col("outcome") == "not_found")
    reason = when(reason_includes_key, concat_ws(": ", reason, key)).otherwise(reason)
    return enriched.withColumn("outcome", outcome).withColumns(
        {"status": status, "reason": reason}
    )


def classify_requests(
    log: DataFrame, objects: DataFrame, profile: HandlerProfile
) -> DataFrame:
    """Classify each log row using the handler's rules.

    Adds ``object_key``, the name of the first matching rule as ``outcome``, its ``status`` and
    ``reason``, and the ``content_bytes`` served.
    """
    enriched = lookup_objects(
        log.withColumn("object_key", profile.object_key()), objects
    )
    return (
        _with_decision(enriched, profile)
        .withColumn(
            "content_bytes", when(col("outcome") == "served", col("size_bytes"))
        )
        .drop(*_OBJECT_COLUMNS)
    )


def build_request_rows(log: DataFrame) -> DataFrame:
    """Build one typed row per request recorded by the logging handler, regardless of status."""
    return deduplicate_requests(
        parse_requests(log.filter(is_logged())),
        "country",
        "client_ip",
        "gender",
        "age",
        "income",
        LOGGED_PROFILE.is_denied().alias("is_banned"),
        "time_of_day",
        "requested_file",
    )


def build_failed_request_rows(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Build a child row for each request in :func:`build_request_rows` whose status is not 200."""
    failed = classify_requests(log.filter(is_logged()), objects, LOGGED_PROFILE).filter(
        "outcome != 'served'"
    )
    failures = failed.select(
        col("ts").alias("time_of_request"),
        target().alias("requested_file"),
        col("status").alias("error_code"),
        "request_id",
    )
    return distinct_rows(failures, "request_id")


def _denial_fields(profile: HandlerProfile) -> list[Column]:
    """Return a denial's ``country, path, method, timestamp``; a null method is omitted from the JSON."""
    return [
        profile.country().alias("country"),
        profile.path().alias("path"),
        when(lit(profile.parses_url), col("method")).alias("method"),
        times.iso_text(col("ts")).alias("timestamp"),
    ]


def build_denial_message(profile: HandlerProfile) -> Column:
    """Build the JSON message that a handler publishes for a denied request."""
    return to_json(struct(*_denial_fields(profile)), {"ignoreNullFields": "true"})


def build_forbidden_events(log: DataFrame, *profiles: HandlerProfile) -> DataFrame:
    """Build one event per handler and denied request, with the JSON ``message`` and its fields."""
    events = [
        when(p.is_denied(), struct(lit(p.name).alias("profile"), *_denial_fields(p)))
        for p in profiles
    ]
    fields = ("country", "path", "method", "timestamp")
    message = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return (
        deduplicate_requests(log.filter(_denied_by_any(profiles)), *DENIAL_COLUMNS)
        .select("request_id", inline(array(*events)))
        .filter(col("profile").isNotNull())
        .select("profile", "request_id", *fields, message.alias("message"))
    )


def build_banned_events(requests: DataFrame) -> DataFrame:
    """Build the logging handler's denial events (``request_id, message``) from :func:`build_request_rows`."""
    timestamp = times.iso_text(col("time_of_day")).alias("timestamp")
    payload = struct("country", col("requested_file").alias("path"), timestamp)
    return requests.filter("is_banned").select(
        "request_id", to_json(payload).alias("message")
    )


def preaggregate_requests(log: DataFrame, *columns: Column) -> DataFrame:
    """Group requests by the given columns and the rule inputs, counting them as ``requests``.

    The result can be classified like a log, but has a few rows per hot target instead of millions.
    """
    normalized = log.withColumn(
        "x_country", when(_denied_by_any(PROFILES.values()), col("x_country"))
    )
    deduplicated = deduplicate_requests(normalized, *columns, *DECISION_COLUMNS).drop(
        "request_id"
    )
    return deduplicated.groupBy(deduplicated.columns).agg(count("*").alias("requests"))


def compare_handler_statuses(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Count requests per combination of the four handlers' statuses; 0 means no response."""
    request_groups = preaggregate_requests(log)
    # Handlers that derive the object key in the same way share a lookup.
    for profiles in (
        [FUNCTION_PROFILE],
        [BASIC_PROFILE, LOGGED_PROFILE, ZONAL_PROFILE],
    ):
        keyed = request_groups.drop(*_OBJECT_COLUMNS).withColumn(
            "object_key", profiles[0].object_key()
        )
        request_groups = lookup_objects(keyed, objects)
        for profile in profiles:
            status = coalesce("status", lit(0))
            request_groups = _with_decision(request_groups, profile).withColumn(
                f"{profile.name}_status", status
            )
    status_cols = [f"{name}_status" for name in PROFILES]
    return request_groups.groupBy(*status_cols).agg(F.sum("requests").alias("requests"))
