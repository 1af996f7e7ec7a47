"""Tests for encoding, train/test splits and the three models, using brute-force results and held-out accuracy."""

import csv
import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from sitelens.jobs import log_to_model, models
from sitelens.operators import (
    boosting,
    country,
    encoding,
    forest,
    income,
    metrics,
    splits,
)
from sitelens.queries import clients as queries
from sitelens.sources import exports
from sitelens.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, rows

CLIENTS_SCHEMA = "client_id long, country string, gender string, total_requests long, income_range_id long"
CLIENT_IP_SCHEMA = "client_id long, client_ip string, country string"


def read_csv(directory) -> list[dict]:
    records = []
    for part_file in directory.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def make_exact_distance_fn(clients: list[tuple]):
    """Return a function computing the squared distance between standardised dense vectors as an exact fraction."""
    labelled = [client for client in clients if client[4] is not None]
    levels = [
        (i, v) for i in (1, 2) for v in sorted({c[i] for c in labelled} - {None})[1:]
    ]
    vectors = {c: [int(c[i] == level) for i, level in levels] + [c[3]] for c in clients}
    variances = [
        Fraction(sum(v * v for v in column), len(column))
        - Fraction(sum(column), len(column)) ** 2
        for column in zip(*(vectors[client] for client in labelled))
    ]
    return lambda a, b: sum(
        (x - y) ** 2 / variance
        for x, y, variance in zip(vectors[a], vectors[b], variances)
        if x != y and variance
    )


def find_nearest_neighbours(
    client: tuple, train: list[tuple], distance, k: int
) -> list[tuple]:
    candidates = [other for other in train if other != client]
    return sorted(
        (distance(client, other), other[0], other[4]) for other in candidates
    )[:k]


def vote(neighbours: list[tuple]) -> int:
    votes = Counter(label for _, _, label in neighbours)
    return min(votes, key=lambda label: (-votes[label], label))


def generate_clients(
    seed: int,
    size: int,
    num_countries: int,
    num_genders: int,
    request_totals: list[int],
) -> list[tuple]:
    rng = random.Random(seed)

    def sample_category(cardinality: int) -> str | None:
        return rng.choice([None, *[str(int(cardinality * rng.random() ** 2))] * 9])

    return [
        (
            key,
            sample_category(num_countries),
            sample_category(num_genders),
            rng.choice(request_totals),
            rng.choice([1, 2, 3, None]),
        )
        for key in rng.sample(range(-size, size), size)
    ]


CLIENT_DATASETS = {
    "many ties": generate_clients(1, 250, 6, 3, [0, 1, 2, 3, 4]),
    "rare levels": generate_clients(2, 250, 120, 30, [*range(40), 900]),
    "constant amount": [
        *generate_clients(3, 80, 20, 3, [5]),
        (999, "0", "0", 77, None),
    ],
    # The outlier inflates the variance, so a one-request difference is lost in double precision
    # when added to the country term of the distance.
    "gaps below double precision": [
        *generate_clients(4, 150, 60, 4, [*range(9)]),
        (999, "1", "1", 10**12, 1),
    ],
    "fewer than k": [
        (1, "a", None, 3, 2),
        (2, "b", None, 1, 1),
        (3, "c", "x", 2, None),
    ],
}


@pytest.mark.parametrize("clients", CLIENT_DATASETS.values(), ids=list(CLIENT_DATASETS))
def test_nearest_neighbours_match_exact_brute_force(spark, clients):
    distance = make_exact_distance_fn(clients)
    labelled = [c for c in clients if c[4] is not None]
    expected = [
        (client[0], rank, key, label, math.sqrt(squared_distance))
        for client in clients
        if client[4] is None
        for rank, (squared_distance, key, label) in enumerate(
            find_nearest_neighbours(client, labelled, distance, 7), 1
        )
    ]
    features = income.prepare_income_features(
        spark.createDataFrame(clients, CLIENTS_SCHEMA)
    )
    assert_same_rows(rows(income.find_unlabelled_neighbours(features)), expected)


def test_leave_one_out_matches_brute_force(spark):
    clients = [
        client for client in CLIENT_DATASETS["many ties"] if client[4] is not None
    ]
    distance = make_exact_distance_fn(clients)
    neighbours = {
        client: find_nearest_neighbours(client, clients, distance, 15)
        for client in clients
    }
    correct_by_k = {
        k: sum(vote(neighbours[c][:k]) == c[4] for c in clients)
        for k in range(1, 16, 2)
    }
    best_k = max(correct_by_k, key=correct_by_k.get)
    num_clients = len(clients)
    scores = income.select_k(
        income.prepare_income_features(spark.createDataFrame(clients, CLIENTS_SCHEMA))
    )
    assert_same_rows(
        rows(scores),
        [
            (k, num_clients, n, n / num_clients, k == best_k)
            for k, n in correct_by_k.items()
        ],
    )


def test_single_labelled_client_has_no_neighbours(spark):
    features = income.prepare_income_features(
        spark.createDataFrame([(1, "a", "x", 3, 2)], CLIENTS_SCHEMA)
    )
    assert rows(income.select_k(features)) == []
    assert [row[-3:] for row in rows(income.predict_income(features))] == [
        (2, True, None)
    ]


def test_income_job_publishes_predictions_metrics_and_scaled_features(spark, tmp_path):
    clients = [
        client for client in CLIENT_DATASETS["many ties"] if client[4] is not None
    ]
    clients_df = spark.createDataFrame(clients, CLIENTS_SCHEMA)
    result = models.run_income_neighbours(clients_df, str(tmp_path / "out"), 4)
    predictions = {
        key: label for key, _, is_test, label in rows(result.predictions) if is_test
    }
    train = [client for client in clients if client[0] not in predictions]
    test = [client for client in clients if client[0] in predictions]
    distance = make_exact_distance_fn(clients)
    assert predictions == {
        client[0]: vote(find_nearest_neighbours(client, train, distance, 4))
        for client in test
    }
    assert len(test) == math.ceil(len(clients) / 5)

    confusion_counts = Counter((client[4], predictions[client[0]]) for client in test)
    assert result.accuracy == sum(
        confusion_counts[label, label] for label in (1, 2, 3)
    ) / len(test)
    assert {
        row[:2]: row[2] for row in rows(result.confusion) if row[2]
    } == confusion_counts

    records = read_csv(tmp_path / "out" / "results")
    feature_names = [
        *(f"country_{n}" for n in range(1, 6)),
        "gender_1",
        "gender_2",
        "total_requests",
    ]
    assert list(records[0]) == [
        *feature_names,
        income.TRUE_LABEL_COLUMN,
        income.PREDICTION_COLUMN,
    ]
    request_totals = np.array([client[3] for client in clients])
    expected_scaled = sorted(
        (client[3] - request_totals.mean()) / request_totals.std() for client in test
    )
    assert sorted(
        float(record["total_requests"]) for record in records
    ) == pytest.approx(expected_scaled)


def test_one_hot_encoding_drops_first_level_and_resolves_name_collisions(spark):
    values = ["a-b", None, "a b", "A, B", "", "é"]
    df = spark.createDataFrame(
        [(i, v, 2) for i, v in enumerate(values)], "id int, c string, n long"
    )
    feature_space = encoding.FeatureSpace.fit(df, ["c"], "n")
    assert rows(feature_space.feature_names()) == list(
        enumerate(["c_A_B", "c_a_b_2", "c_a_b_3", "c_é", "n"])
    )
    vectors = [
        vector for _, vector in rows(feature_space.one_hot(df).select("id", "features"))
    ]
    assert vectors[0] == (0, 0, 1, 0, 2) and vectors[1] == vectors[4] == (0, 0, 0, 0, 2)
    assert {
        vector[-1]
        for (vector,) in rows(feature_space.standardize(df).select("features"))
    } == {0.0}


def test_feature_names_and_dictionaries_are_published(spark, tmp_path):
    clients = spark.createDataFrame(CLIENT_DATASETS["fewer than k"], CLIENTS_SCHEMA)
    matrix = models.publish_features(clients, str(tmp_path / "features"), scaled=True)
    assert rows(matrix) == [(1, 2, (-1.0, 1.0)), (2, 1, (1.0, -1.0))]
    part_files = sorted(tmp_path.glob("features/feature_names/*.txt"))
    assert (
        "".join(path.read_text() for path in part_files)
        == "country_b\ntotal_requests\n"
    )

    pairs = spark.createDataFrame(
        [(1, "10.0.0.2", ""), (2, "10.0.0.10", "B")], CLIENT_IP_SCHEMA
    )
    models.publish_encoded_pairs(pairs, str(tmp_path / "codes"))
    addresses = spark.read.parquet(str(tmp_path / "codes" / "addresses"))
    assert rows(addresses) == [("10.0.0.10", 0), ("10.0.0.2", 1)]
    assert rows(spark.read.parquet(str(tmp_path / "codes" / "countries"))) == [
        ("", 0),
        ("B", 1),
    ]

    query_ips = spark.createDataFrame(
        zip(["1", "10.0.0.10", "10.0.0.11", "9", "9"]), "client_ip string"
    )
    encoded_ips = encoding.lookup_codes(query_ips, addresses, "client_ip", "ip_code")
    assert [row[1:] for row in rows(encoded_ips)] == [
        (0, False),
        (0, True),
        (1, False),
        (2, False),
    ]


def test_high_cardinality_column_is_encoded_and_exported(spark, tmp_path):
    df = spark.range(100_002).selectExpr(
        "id", "format_string('%06d', id) AS c", "id % 2 AS n"
    )
    feature_space = encoding.FeatureSpace.fit(df, ["c"], "n")
    sample_df = df.filter("id IN (0, 100001)")
    vectors = [
        vector
        for _, vector in rows(feature_space.one_hot(sample_df).select("id", "features"))
    ]
    assert vectors == [(0,) * 100_002, (0,) * 100_000 + (1, 1)]
    scaled_df = feature_space.standardize(sample_df).select(
        col("features").cast("array<string>")
    )
    exports.write_wide_csv(
        feature_space.feature_names(), scaled_df, str(tmp_path / "wide"), files=2
    )
    last_level_values = sorted(
        float(record["c_100001"]) for record in read_csv(tmp_path / "wide")
    )
    assert last_level_values == pytest.approx([-(100_001**-0.5), 100_001**0.5])


def compute_class_quotas(class_sizes: dict[int, int]) -> dict[int, int]:
    total = sum(class_sizes.values())
    test_size = math.ceil(total / 5)
    quotas = {label: test_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % total), label),
    )
    rounded_up_labels = set(by_remainder[: test_size - sum(quotas.values())])
    return {
        label: quota + (label in rounded_up_labels) for label, quota in quotas.items()
    }


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({1: 6, 2: 3, 3: 2}, {1: 2, 2: 1, 3: 0}),
        ({7: 1, 5: 1}, {5: 1, 7: 0}),
        ({0: 15}, {0: 3}),
    ],
)
def test_stratified_split_allocates_quotas_by_largest_remainder(spark, sizes, quotas):
    labelled = spark.createDataFrame(
        enumerate(Counter(sizes).elements()), "id long, label long"
    )
    split = rows(splits.stratified_split(labelled, "id", "label"))
    assert {label: quota for _, label, quota, _ in split} == quotas


def test_stratified_split_is_exact_for_high_cardinality_labels(spark):
    labelled = spark.range(37_000).withColumn("label", expr("id % 10001"))
    split = rows(splits.stratified_split(labelled, "id", "label"))
    quotas = compute_class_quotas(Counter(label for _, label, _, _ in split))
    assert Counter(label for _, label, _, is_test in split if is_test) == Counter(
        quotas
    )


def test_boosting_supports_more_classes_than_max_boosters(spark):
    labelled = spark.range(300).selectExpr(
        "id % 6 AS y", "string(y) AS c", "1 AS n", "id < 30 AS is_test"
    )
    predictions = boosting.boosted_classify(
        labelled, ["c"], "n", "y", iterations=2, max_boosters=3
    )
    assert predictions.count() == predictions.filter("prediction = y").count() == 300


def test_boosting_predicts_every_class_for_unseen_feature_combinations(spark):
    labelled = spark.range(250).selectExpr(
        "id % 5 AS y", "string(y) AS c", "id < 25 AS is_test", "IF(is_test, 2, 1) AS n"
    )
    predictions = boosting.boosted_classify(
        labelled, ["c"], "n", "y", iterations=2, max_boosters=2
    )
    assert predictions.count() == predictions.filter("prediction = y").count() == 250


def test_split_is_exact_deterministic_and_uniform(spark):
    labelled = spark.range(5001).withColumn("label", expr("int(log2(id + 1))"))
    split = rows(splits.stratified_split(labelled, "id", "label"))
    quotas = compute_class_quotas(Counter(label for _, label, _, _ in split))
    assert {label: quota for _, label, quota, _ in split} == quotas
    assert Counter(label for _, label, _, is_test in split if is_test) == Counter(
        quotas
    )
    assert (
        rows(splits.stratified_split(labelled.repartition(3), "id", "label")) == split
    )
    assert rows(splits.stratified_split(labelled, "id", "label", seed=1)) != split

    test_keys = [
        key for key, _, is_test in rows(splits.random_split(labelled, "id")) if is_test
    ]
    assert len(test_keys) == 1001
    for bucket_counts in (
        Counter(key % 5 for key in test_keys),
        Counter(key // 1001 for key in test_keys),
    ):
        assert all(160 < count < 240 for count in bucket_counts.values())


def test_confusion_matrix_includes_labels_absent_from_test_set(spark):
    predictions = spark.createDataFrame([(1, 1), (1, 5)], "truth long, predicted long")
    matrix = metrics.confusion_matrix(
        predictions, "truth", "predicted", spark.range(1, 6, 4)
    )
    assert rows(matrix) == [(1, 1, 1, 2), (1, 5, 1, 2), (5, 1, 0, 0), (5, 5, 0, 0)]


def fit_decision_tree(sample: dict[int, Counter]):
    """Fit an unpruned classification tree using Gini impurity and return its class-probability function."""

    def count_labels(codes: list[int]) -> Counter:
        return sum((sample[code] for code in codes), Counter())

    def compute_weighted_purity(codes: list[int]) -> float:
        counts = count_labels(codes)
        return sum(n * n for n in counts.values()) / counts.total()

    codes = sorted(sample)
    counts = count_labels(codes)
    if len(codes) == 1 or len(counts) == 1:
        return lambda _: {
            label: Fraction(n, counts.total()) for label, n in counts.items()
        }
    split_index = max(
        range(1, len(codes)),
        key=lambda i: compute_weighted_purity(codes[:i])
        + compute_weighted_purity(codes[i:]),
    )
    left = fit_decision_tree({code: sample[code] for code in codes[:split_index]})
    right = fit_decision_tree({code: sample[code] for code in codes[split_index:]})
    return lambda value: (
        left if value <= (codes[split_index - 1] + codes[split_index]) / 2 else right
    )(value)


def test_forest_matches_reference_decision_trees(spark, monkeypatch):
    block_size = 16
    num_trees = 15
    rng = random.Random(5)
    monkeypatch.setattr(forest, "_CODES_PER_BLOCK", block_size)
    codes = rng.choices([*range(3, 50), *range(120, 140)], k=110)
    train = [
        (code, code // 25 if rng.random() < 0.7 else rng.randrange(6)) for code in codes
    ]
    blocks = defaultdict(list)
    for (code, label), count in sorted(Counter(train).items()):
        blocks[code // block_size].append((code, label, count))

    class_scores = defaultdict(Counter)
    for tree in range(num_trees):
        sample = defaultdict(Counter)
        for block, label_counts in blocks.items():
            weights = forest.bootstrap_weights(
                np.array(label_counts)[:, 2], forest.SEED, tree, block
            )
            for (code, label, _), weight in zip(label_counts, weights.tolist()):
                if weight:
                    sample[code][label] = weight
        predict_proba = fit_decision_tree(sample)
        for code in range(151):
            class_scores[code].update(predict_proba(code))

    leaves = forest.grow_forest(
        spark.createDataFrame(train, "x long, y long"), "x", "y", 150, num_trees
    )
    predictions = forest.forest_classify(leaves, spark.range(151).toDF("x"), "x")
    assert rows(predictions) == [
        (code, min(s, key=lambda y: (-s[y], y))) for code, s in class_scores.items()
    ]


def test_forest_predicts_seen_ips_with_random_country_labels(spark, tmp_path):
    rng = random.Random(6)
    ip_countries = [
        (f"10.0.{n // 256}.{n % 256}", f"land, {rng.randrange(300)}")
        for n in range(5000)
    ]
    pairs = spark.createDataFrame(
        [(key, *rng.choice(ip_countries)) for key in range(10_001)], CLIENT_IP_SCHEMA
    )
    result = models.run_country_forest(pairs, str(tmp_path / "out"))
    train = [row for row in rows(result.predictions) if not row[3]]
    test = [row for row in rows(result.predictions) if row[3]]
    assert len(test) == 2001 and {row[4] for row in train} == {None}
    assert result.accuracy == sum(row[2] == row[4] for row in test) / len(test)
    csv_rows = sorted(
        tuple(record.values()) for record in read_csv(tmp_path / "out" / "results")
    )
    assert csv_rows == sorted((row[1], row[2], row[4]) for row in test)

    train_ips = {row[1] for row in train}
    class_sizes = Counter(row[2] for row in train)
    majority_class = min(class_sizes, key=lambda name: (-class_sizes[name], name))
    expected = {}
    for group, seen_flags in {
        "seen": {True},
        "unseen": {False},
        "all": {True, False},
    }.items():
        subset = [row for row in test if (row[1] in train_ips) in seen_flags]
        correct = sum(r[2] == r[4] for r in subset)
        baseline_correct = sum(r[2] == majority_class for r in subset)
        expected[group] = (
            len(subset),
            correct,
            correct / len(subset),
            baseline_correct / len(subset),
        )
    assert {
        row[0]: row[1:] for row in rows(country.accuracy_report(result.predictions))
    } == expected
    assert expected["seen"][2] > 0.99


def test_country_model_predicts_majority_country_for_shared_ip(spark):
    countries = ["A"] * 20 + ["M"] * 60 + ["Z"] * 20
    pairs = spark.createDataFrame(
        [(key, "10.0.0.1", name) for key, name in enumerate(countries)],
        CLIENT_IP_SCHEMA,
    )
    model = country.train_country_model(pairs)
    class_shares = rows(model.leaves.groupBy("label").agg(avg("share") / 10**9))
    assert [share for _, share in class_shares] == pytest.approx(
        [0.2, 0.6, 0.2], abs=0.03
    )
    assert rows(model.predict(pairs.select("client_ip").distinct())) == [
        ("10.0.0.1", True, "M")
    ]


def test_precomputed_predictions_match_forest_without_reading_leaves(spark):
    rng = random.Random(0)
    train = [
        (n, f"10.0.{n % 70 * 2}", rng.choice(f"{n % 70 // 9}" * 3 + "AB"))
        for n in range(150)
    ]
    model = country.train_country_model(spark.createDataFrame(train, CLIENT_IP_SCHEMA))
    query_ips = spark.createDataFrame(
        zip(["", "9", *(f"10.0.{n}" for n in range(150))]), "client_ip string"
    )
    encoded_ips = encoding.lookup_codes(
        query_ips, model.addresses, "client_ip", "ip_code"
    )
    expected = encoded_ips.join(
        forest.forest_classify(model.leaves, encoded_ips, "ip_code"), "ip_code"
    )
    expected = expected.join(model.countries, expr("prediction = country_code"))
    predictions = replace(model, leaves=None).predict(query_ips)
    assert rows(predictions) == rows(
        expected.select("client_ip", "is_known", "country")
    )


def test_country_job_writes_nothing_for_empty_input(spark, tmp_path):
    result = models.run_country_forest(
        spark.createDataFrame([], CLIENT_IP_SCHEMA), str(tmp_path / "out")
    )
    assert result.accuracy is None and result.predictions.isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_boosting_accuracy_is_comparable_to_per_country_majority_baseline(
    spark, tmp_path
):
    clients = models.read_clients(spark, data_dir("sf0.1"))
    result = models.run_income_boosting(clients, str(tmp_path / "out"))
    scored_rows = result.predictions.join(clients, "client_id").collect()
    labels_by_country = defaultdict(list)
    predictions_by_features = defaultdict(set)
    for row in scored_rows:
        if row.is_test:
            predictions_by_features[row.country, row.gender, row.total_requests].add(
                row.pred_income_range_id
            )
        else:
            labels_by_country[row.country].append((0, 0, row.income_range_id))
    majority_labels = {name: vote(labels) for name, labels in labels_by_country.items()}
    baseline_matches = [
        majority_labels.get(row.country) == row.income_range_id
        for row in scored_rows
        if row.is_test
    ]
    assert result.accuracy >= sum(baseline_matches) / len(baseline_matches) - 0.02
    assert {len(predictions) for predictions in predictions_by_features.values()} == {1}
    assert (
        len(read_csv(tmp_path / "out" / "results"))
        == len(baseline_matches)
        == math.ceil(len(scored_rows) / 5)
    )


def test_evaluation_reports_are_consistent_with_predictions(spark, shared_dir):
    predictions = rows(queries.income_prediction(spark, shared_dir))
    confusion_counts = Counter(
        (actual, predicted) for _, actual, is_test, predicted in predictions if is_test
    )
    matrix = rows(queries.income_confusion_matrix(spark, shared_dir))
    assert {row[:2]: row[2] for row in matrix if row[2]} == confusion_counts

    matches = [
        row[2] == row[4]
        for row in rows(queries.country_prediction(spark, shared_dir))
        if row[3]
    ]
    report = rows(queries.country_accuracy_report(spark, shared_dir))
    assert report[0][:3] == ("all", len(matches), sum(matches))


def test_log_to_model_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    table_names = ("request_log", "bucket_objects", "income_ranges")
    log, *lookup_tables = (read_table(spark, odd_dir, name) for name in table_names)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(models, "run_income_neighbours", lambda *_: 1 / 0)
        log_to_model.run_log_to_model(log, *lookup_tables, str(tmp_path))
    resumed = log_to_model.run_log_to_model(log.limit(0), *lookup_tables, str(tmp_path))
    labelled = read_table(spark, str(tmp_path / "normalized"), "site_clients").dropna()
    assert rows(
        resumed.predictions.select(income.KEY_COLUMN, income.TRUE_LABEL_COLUMN)
    ) == rows(labelled.select(income.KEY_COLUMN, income.LABEL_COLUMN))
    assert (
        0
        <= resumed.accuracy
        == log_to_model.run_log_to_model(log, *lookup_tables, str(tmp_path)).accuracy
    )
    with pytest.raises(FileExistsError, match="was begun with"):
        log_to_model.run_log_to_model(log, *lookup_tables, str(tmp_path), k=3)


def test_identical_result_rows_are_distributed_across_csv_files(
    spark, tmp_path, monkeypatch
):
    identical_clients = spark.range(1000).selectExpr(
        "id AS client_id",
        "'A' AS country",
        "'F' AS gender",
        "1L AS total_requests",
        "1L AS income_range_id",
    )
    monkeypatch.setattr(models, "_VALUES_PER_FILE", 50)
    models.run_income_neighbours(identical_clients, str(tmp_path / "model"))
    lines_per_file = [
        path.read_text().splitlines()
        for path in (tmp_path / "model" / "results").glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {
        "total_requests,true_income_range_id,pred_income_range_id"
    }
    assert [line for lines in lines_per_file for line in lines[1:]] == ["0.0,1,1"] * 200
    assert max(map(len, lines_per_file)) < 70
