"""Operators for the client database: IP addresses, clients and their requests.

ips(ip_id, client_ip, country)
clients(client_id, gender, age, income_range_id, ip_id)
requests(request_id, client_id)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from sitelens.functions import headers
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.ordering import with_position

# Up to this many income ranges are inlined as a CASE expression; above that, a join is used.
MAX_INLINE_RANGES = 100

_MIN_LONG, _MAX_LONG = -(2**63), 2**63 - 1


def _join_income_ranges(incomes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return ``income, income_range_id`` for each distinct income that falls within a range.

    Each range is exploded into the few bins it overlaps, using a power-of-two bin size near its width.
    Each income is matched on its bin at every bin size, which turns the range join into an equi-join.
    """
    width = col("high").cast("decimal(20, 0)") - col("low") + 1
    bin_bits = least(floor(log2(width)), lit(63))
    range_bins = (
        bounds.filter("low <= high")
        .groupBy("low", "high")
        .agg(F.min("income_range_id").alias("income_range_id"))
        .withColumn("bits", bin_bits.cast("int"))
        .withColumn(
            "cell",
            expr("explode(sequence(shiftright(low, bits), shiftright(high, bits)))"),
        )
    )
    return (
        incomes.distinct()
        .withColumn("bits", explode(sequence(lit(0), lit(63))))
        .withColumn("cell", expr("shiftright(income, bits)"))
        .join(range_bins, ["bits", "cell"])
        .filter("income BETWEEN low AND high")
        .groupBy("income")
        .agg(F.min("income_range_id").alias("income_range_id"))
    )


def with_income_range(df: DataFrame, income_ranges: DataFrame) -> DataFrame:
    """Add ``income_range_id``: the lowest id of a range whose inclusive bounds contain ``income``.

    A null bound means unbounded. The id is null if the income is 0 or matches no range.
    """
    bounds = income_ranges.select(
        "income_range_id",
        coalesce("min_income", lit(_MIN_LONG)).alias("low"),
        coalesce("max_income", lit(_MAX_LONG)).alias("high"),
    )
    collected_bounds = bounds.take(MAX_INLINE_RANGES + 1)
    if len(collected_bounds) > MAX_INLINE_RANGES:
        range_lookup = _join_income_ranges(
            df.select("income").filter("income != 0"), bounds
        )
        return df.join(materialize(range_lookup), "income", "left")
    range_id = when(col("income") == 0, None)
    for candidate_id, low, high in sorted(collected_bounds):
        range_id = range_id.when(col("income").between(low, high), candidate_id)
    return df.withColumn("income_range_id", range_id.cast("bigint"))


def client_profiles(clients: DataFrame, ips: DataFrame) -> DataFrame:
    """Return every client with its IP address and country, both null if it has no match in ``ips``."""
    return clients.join(ips, "ip_id", "left").select(
        "client_id", "gender", "age", "income_range_id", "client_ip", "country"
    )


def requests_per_client(requests: DataFrame) -> DataFrame:
    """Return ``client_id, total_requests``; requests with a null ``client_id`` form one group."""
    return requests.groupBy("client_id").agg(count("*").alias("total_requests"))


def with_request_totals(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each client's ``total_requests``, defaulting to 0."""
    return profiles.join(totals, "client_id", "left").fillna({"total_requests": 0})


def ip_country_pairs(profiles: DataFrame) -> DataFrame:
    """Return ``client_id, client_ip, country`` for clients with a non-null IP address and country."""
    has_ip_and_country = col("client_ip").isNotNull() & col("country").isNotNull()
    return profiles.filter(has_ip_and_country).select(
        "client_id", "client_ip", "country"
    )


def _count_violations(group_counts: DataFrame, **rules: str) -> DataFrame:
    """Return ``checked, rule, violations`` per rule, from pre-aggregated groups of ``n`` rows.

    Each rule is a SQL expression for the number of violating rows in a group.
    """
    totals = group_counts.selectExpr(
        "coalesce(sum(n), 0) AS checked",
        *(
            f"coalesce(sum({violations_expr}), 0) AS {rule}"
            for rule, violations_expr in rules.items()
        ),
    )
    return totals.unpivot("checked", list(rules), "rule", "violations")


def integrity_report(
    clients: DataFrame, ips: DataFrame, requests: DataFrame, income_ranges: DataFrame
) -> DataFrame:
    """Return ``rule, checked, violations`` for orphaned keys, missing values and country conflicts.

    Rows are pre-aggregated by join key, so a hot key does not skew the join.
    """
    client_violations = _count_violations(
        clients.groupBy("ip_id", "income_range_id")
        .agg(count("*").alias("n"))
        .join(ips.selectExpr("ip_id", "true AS has_ip"), "ip_id", "left")
        .groupBy("income_range_id", "has_ip")
        .agg(F.sum("n").alias("n"))
        .join(
            income_ranges.selectExpr("income_range_id", "true AS known"),
            "income_range_id",
            "left",
        ),
        client_without_ip="IF(has_ip, 0, n)",
        client_without_label="IF(income_range_id IS NULL, n, 0)",
        client_unknown_label="IF(known OR income_range_id IS NULL, 0, n)",
    )
    request_violations = _count_violations(
        requests.groupBy("client_id")
        .agg(count("*").alias("n"))
        .join(clients.selectExpr("client_id", "true AS known"), "client_id", "left"),
        request_without_client="IF(known, 0, n)",
    )
    ip_violations = _count_violations(
        ips.groupBy("client_ip").agg(
            count("*").alias("n"),
            expr("count_if(coalesce(country, '') = '') AS blank"),
            expr("min(country) != max(country) AS conflict"),
        ),
        ip_without_address="IF(client_ip IS NULL, n, 0)",
        ip_without_country="blank",
        ip_conflicting_country="IF(conflict AND client_ip IS NOT NULL, n, 0)",
    )
    return (
        client_violations.union(request_violations)
        .union(ip_violations)
        .select("rule", "checked", "violations")
    )


def assign_surrogate_keys(df: DataFrame, columns: list[str], key_col: str) -> DataFrame:
    """Assign a surrogate key to each distinct combination of the columns. Materialize before use."""
    distinct_values = df.select(*columns).distinct().sortWithinPartitions(*columns)
    return distinct_values.withColumn(key_col, monotonically_increasing_id())


def join_surrogate_keys(
    df: DataFrame, key_lookup: DataFrame, key_col: str
) -> DataFrame:
    """Add each row's surrogate key from :func:`assign_surrogate_keys`, using a null-safe join."""
    left = df.alias("rows")
    right = key_lookup.alias("numbered")
    join_conditions = [
        col(f"rows.{column}").eqNullSafe(col(f"numbered.{column}"))
        for column in key_lookup.columns
        if column != key_col
    ]
    return left.join(right, join_conditions).select("rows.*", key_col)


def get_latest_country_claims(log: DataFrame) -> DataFrame:
    """Return ``client_ip, claim``: the latest non-blank country header of each IP address, if any."""
    claim = headers.strip(col("x_country"))
    latest_claim = max_by(claim, when(claim != "", struct("ts", "request_id")))
    return log.groupBy("client_ip").agg(latest_claim.alias("claim"))


def _with_unused_ip_ids(new_ips: DataFrame, ips: DataFrame) -> DataFrame:
    """Assign sequential ids after the maximum ``ip_id``, or fill gaps if that would overflow a long."""
    existing_count, max_id = ips.agg(count("*"), F.max("ip_id")).first()
    new_ips, metrics = save_with_metrics(new_ips, new=count("*"))
    new_ips = with_position(new_ips, ["client_ip"], "position")
    if (max_id or 0) + metrics["new"] < _MAX_LONG:
        return new_ips.withColumn("ip_id", col("position") + ((max_id or 0) + 1))
    candidate_ids = new_ips.sparkSession.range(existing_count + metrics["new"]).toDF(
        "ip_id"
    )
    unused_ids = with_position(
        candidate_ids.join(ips, "ip_id", "left_anti"), ["ip_id"], "position"
    )
    return new_ips.join(unused_ids, "position")


def directory_changes(ips: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``ips`` from a request log, each with its ``action``.

    New IP addresses are inserted; existing ones without a country are updated with the claimed one.
    """
    claims = materialize(get_latest_country_claims(log))
    updates = ips.filter("coalesce(country, '') = ''").join(
        claims.filter("claim IS NOT NULL"), "client_ip"
    )
    existing_ips = ips.select("client_ip").distinct()
    inserts = _with_unused_ip_ids(
        claims.join(existing_ips, "client_ip", "left_anti"), ips
    )
    columns = ("ip_id", "client_ip", "claim AS country")
    return updates.selectExpr(*columns, "'updated' AS action").union(
        inserts.selectExpr(*columns, "'inserted' AS action")
    )
