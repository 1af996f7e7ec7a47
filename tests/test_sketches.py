"""Tests that estimates stay within their stated error bounds when inputs exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from sitelens.operators import sketches
from sitelens.queries import corpus, corpus_sql, graph, graph_sql
from tests.support import data_dir, make_request, rows, run_sql, table


def assert_quantile(
    value: int, percentile: int, sorted_values: list[int], rank_error: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the value does not occur"
    assert (
        min_rank - tolerance
        <= len(sorted_values) * percentile / 100
        <= max_rank + tolerance
    )


def test_degree_quantiles(spark):
    input_dir = data_dir("sf0.1")
    _, out_degrees, in_degrees = map(
        sorted, zip(*rows(run_sql(graph_sql.PAGE_DEGREES, input_dir)))
    )
    estimates = rows(graph.degree_quantiles_approx(spark, input_dir))
    assert [row[:3] for row in estimates] == [
        (direction, percentile, len(out_degrees))
        for direction in ("in", "out")
        for percentile in sketches.PERCENTILES
    ]
    for direction, percentile, _, degree in estimates:
        assert_quantile(
            degree, percentile, out_degrees if direction == "out" else in_degrees, 0.001
        )


def test_income_quantiles_are_observed_values(spark):
    rng = random.Random(1)
    incomes = {
        "": sorted(rng.randrange(1, 10**6) for _ in range(40_000)),
        "beyond doubles": [2**63 - offset for offset in range(200, 0, -1)],
        "one": [5],
    }
    headers = [
        (country, str(income)) for country in incomes for income in incomes[country]
    ]
    headers += [("one", "0"), ("one", "-4"), ("none", "many"), ("none", None)]
    log = [
        make_request(i, x_country=f" {country}", x_income=income)
        for i, (country, income) in enumerate(headers)
    ]
    estimates = rows(
        sketches.estimate_income_quantiles(
            table(spark, "request_log", log + log[:5000])
        )
    )
    assert [row[:3] for row in estimates] == [
        (country, percentile, len(incomes[country]))
        for country in incomes
        for percentile in sketches.PERCENTILES
    ]
    for country, percentile, _, income in estimates:
        assert_quantile(income, percentile, incomes[country], 0.01)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_frequent_bigrams(spark, odd_dir, scale):
    input_dir = odd_dir if scale == "odd" else data_dir(scale)
    counts = dict(rows(run_sql(corpus_sql.BIGRAM_COUNTS, input_dir)))
    occurrences = sum(counts.values())
    estimates = rows(corpus.frequent_bigrams_approx(spark, input_dir))
    assert {b for b, n in counts.items() if n >= 0.001 * occurrences} <= {
        row[0] for row in estimates
    }
    for bigram, estimate, total in estimates:
        assert total == occurrences and counts[bigram] >= 0.0005 * total
        assert abs(estimate - counts[bigram]) <= 0.00025 * total


def test_corpus_cardinality(spark):
    input_dir = data_dir("sf0.01")
    exact_queries = [
        corpus_sql.BIGRAM_COUNTS,
        corpus_sql.LINK_COUNTS,
        corpus_sql.WORD_COUNTS,
    ]
    estimates = rows(corpus.corpus_cardinality_approx(spark, input_dir))
    for (_, occurrences, estimate), sql in zip(estimates, exact_queries, strict=True):
        ((total, distinct),) = rows(
            run_sql(f"SELECT sum(n), count(*) FROM ({sql})", input_dir)
        )
        assert occurrences == total and estimate == pytest.approx(distinct, rel=0.05)


def test_distinct_visitors_over_trailing_weeks(spark):
    rng = random.Random(2)
    log = [
        make_request(
            request_id,
            86_400 * rng.choice([0, 1, 6, 7, 20]),
            client_ip=str(rng.randrange(30_000)),
        )
        for request_id in range(50_000)
    ]
    log.append(make_request(-1, client_ip="", x_country="Verim"))
    daily_ips = defaultdict(set)
    request_counts = Counter()
    for row in log:
        daily_ips[row["ts"].date(), row.get("x_country", "")].add(row["client_ip"])
        request_counts[row["ts"].date(), row.get("x_country", "")] += 1
    estimates = rows(
        sketches.estimate_distinct_visitors(
            table(spark, "request_log", log + log[:100])
        )
    )
    assert {row[:2]: row[2] for row in estimates} == request_counts
    for day, country, _, daily_count, weekly_count in estimates:
        weekly_ips = set().union(
            *(daily_ips[day - timedelta(days=offset), country] for offset in range(7))
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(daily_ips[day, country]), len(weekly_ips)), rel=0.05
        )
