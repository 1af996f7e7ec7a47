"""A random forest that predicts a client's country from its IP address.

The input is ``client_id, client_ip, country`` rows without nulls. The only feature is the
index of the IP address among the distinct addresses, sorted lexicographically.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from sitelens.operators import encoding, forest, splits
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import with_position
from sitelens.plans.skew import prefilter_by_keys


@dataclass(frozen=True)
class EncodedPairs:
    """IP-country pairs label-encoded as ``ip_code`` and ``country_code``, with both lookup tables."""

    rows: DataFrame
    addresses: DataFrame
    countries: DataFrame


@dataclass(frozen=True)
class CountryModel:
    """A trained forest's leaves, label-encoding lookup tables and precomputed predictions.

    ``intervals`` indexes the contiguous IP address ranges that share a ``pred_country``. Its
    ``client_ip`` is the inclusive upper bound of each range, and is null for the last one.
    """

    leaves: DataFrame
    addresses: DataFrame
    countries: DataFrame
    intervals: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``is_known`` and ``pred_country`` for any ``client_ip``, without evaluating the trees."""
        distinct_ips = materialize(df.select("client_ip").distinct())
        known_ips = prefilter_by_keys(self.addresses, distinct_ips).selectExpr(
            "client_ip", "true AS is_known"
        )
        predictions = (
            encoding.lookup_codes(
                distinct_ips, self.intervals.dropna(), "client_ip", "interval"
            )
            .drop("is_known")
            .join(self.intervals.drop("client_ip"), "interval", "left")
            .join(known_ips, "client_ip", "left")
            .selectExpr("client_ip", "is_known IS NOT NULL AS is_known", "pred_country")
        )
        return df.join(materialize(predictions), "client_ip")

    def save(self, folder: str) -> None:
        """Write the model as four Parquet tables."""
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{folder}/{field.name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CountryModel":
        """Read a saved model."""
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )


def encode_pairs(pairs: DataFrame) -> EncodedPairs:
    """Label-encode IP addresses and countries as consecutive integers from 0, in code point order."""
    pairs = materialize(pairs)
    addresses = encoding.label_encode(pairs, "client_ip", "ip_code")
    countries = encoding.label_encode(pairs, "country", "country_code")
    encoded = pairs.join(addresses, "client_ip").join(countries, "country")
    return EncodedPairs(
        encoded.select(*pairs.columns, "ip_code", "country_code"), addresses, countries
    )


def _predict_countries(
    leaves: DataFrame, countries: DataFrame, df: DataFrame
) -> DataFrame:
    """Return materialized ``ip_code, pred_country`` rows, one per distinct ``ip_code``."""
    country_names = countries.selectExpr(
        "country_code AS prediction", "country AS pred_country"
    )
    predictions = forest.forest_classify(leaves, df, "ip_code")
    return materialize(predictions.join(country_names, "prediction").drop("prediction"))


def train_country_model(pairs: DataFrame) -> CountryModel:
    """Train the forest on all pairs and precompute its prediction for every possible IP address.

    Duplicate pairs are aggregated into weights first, so a shared gateway IP is encoded only once.
    """
    encoded = encode_pairs(
        pairs.groupBy("client_ip", "country").agg(count("*").alias("clients"))
    )
    max_code = encoded.addresses.count()
    leaves = forest.grow_forest(
        encoded.rows, "ip_code", "country_code", max_code, weight="clients"
    )
    predictions = _predict_countries(
        leaves,
        encoded.countries,
        pairs.sparkSession.range(max_code + 1).toDF("ip_code"),
    )
    next_predictions = predictions.withColumn("ip_code", col("ip_code") - 1)
    upper_bounds = predictions.join(
        next_predictions, predictions.columns, "left_anti"
    ).join(encoded.addresses, "ip_code", "left")
    intervals = with_position(upper_bounds, ["ip_code"], "interval").drop("ip_code")
    return CountryModel(leaves, encoded.addresses, encoded.countries, intervals)


def predict_country(pairs: DataFrame) -> DataFrame:
    """Split the pairs randomly, train on the training set and predict the test set.

    Returns ``client_id, client_ip, true_country, is_test, pred_country`` for both sets.
    """
    encoded = encode_pairs(pairs)
    split_pairs = splits.random_split(materialize(encoded.rows), "client_id")
    train = split_pairs.filter("NOT is_test")
    test = split_pairs.filter("is_test")
    leaves = forest.grow_forest(
        train, "ip_code", "country_code", encoded.addresses.count()
    )
    predictions = _predict_countries(leaves, encoded.countries, test)
    return (
        test.join(predictions, "ip_code", "left")
        .unionByName(train, allowMissingColumns=True)
        .selectExpr(
            "client_id",
            "client_ip",
            "country AS true_country",
            "is_test",
            "pred_country",
        )
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Report test accuracy for IP addresses seen in training, for unseen ones, and overall.

    ``baseline`` is the accuracy of always predicting the most frequent country in the training set.
    """
    train = predictions.filter("NOT is_test")
    country_counts = (
        train.groupBy("true_country").count().orderBy(desc("count"), "true_country")
    )
    majority_country = next((row.true_country for row in country_counts.take(1)), None)
    ip_stats = predictions.groupBy("client_ip").agg(
        expr("bool_or(NOT is_test) AS seen"),
        count_if("is_test").alias("test_rows"),
        expr("count_if(pred_country = true_country) AS correct"),
        count_if(col("is_test") & (col("true_country") == majority_country)).alias(
            "majority"
        ),
    )
    group_filters = {"seen": "seen", "unseen": "NOT seen", "all": "true"}
    totals = [
        struct(
            lit(group).alias("address_group"),
            *(
                expr(
                    f"coalesce(sum({metric}) FILTER (WHERE {condition}), 0) AS {metric}"
                )
                for metric in ("test_rows", "correct", "majority")
            ),
        )
        for group, condition in group_filters.items()
    ]
    return (
        ip_stats.agg(array(*totals).alias("groups"))
        .select(inline("groups"))
        .withColumn("accuracy", try_divide("correct", "test_rows"))
        .withColumn("baseline", try_divide("majority", "test_rows"))
        .drop("majority")
    )
