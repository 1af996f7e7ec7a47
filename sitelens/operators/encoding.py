"""Label encoding, one-hot encoding and feature scaling for the models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    pmod,
    regexp_replace,
    row_number,
    struct,
    when,
)

from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.ordering import with_position, with_exclusive_prefix_sum
from sitelens.plans.skew import broadcast_if_small, get_shuffle_partitions


def label_encode(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Build a dictionary mapping a column's distinct values to 0-based codes in code point order.

    The result is a materialized lookup table that can be joined to encode or decode values.
    """
    return with_position(df.select(column).distinct(), [column], code_col)


def lookup_codes(
    values: DataFrame, dictionary: DataFrame, column: str, code_col: str
) -> DataFrame:
    """Return each distinct value with its code and an ``is_known`` flag.

    The code is the number of dictionary values that sort before the value, so values missing
    from the dictionary also get one.
    """
    merged = (
        values.select(column, lit(0).alias("known"), lit(True).alias("wanted"))
        .union(dictionary.select(column, lit(1), lit(False)))
        .groupBy(column)
        .agg(F.max("known").alias("known"), F.max("wanted").alias("wanted"))
    )
    encoded = with_exclusive_prefix_sum(merged, [column], "known", code_col).filter(
        "wanted"
    )
    return encoded.select(column, code_col, (col("known") == 1).alias("is_known"))


@dataclass(frozen=True)
class FeatureSpace:
    """One-hot encoded string columns (``categories``) followed by one integer column (``amount``).

    ``levels(category, level, size)`` has a row for each value of each category except the
    reference level, which is the first in code point order. The reference level, nulls and unseen
    values encode as all zeros. ``size`` is the level's frequency in the fitted data, and ``rows``
    is the total number of fitted rows.
    """

    categories: tuple[str, ...]
    amount: str
    levels: DataFrame
    level_count: int
    rows: int
    amount_sum: int
    amount_square_sum: int

    @classmethod
    def fit(
        cls, df: DataFrame, categorical_cols: Sequence[str], numeric_col: str
    ) -> "FeatureSpace":
        """Compute the category levels and the exact moments needed for scaling in one pass."""
        decimal_value = col(numeric_col).cast("decimal(19, 0)")
        level_stats = (
            df.unpivot(numeric_col, list(categorical_cols), "category", "level")
            .groupBy("category", "level")
            .agg(
                count("*").alias("size"),
                F.sum(decimal_value),
                F.sum(decimal_value * decimal_value),
            )
            .toDF("category", "level", "size", "total", "squares")
        )

        def when_category(category: str, column: str) -> Column:
            return when(col("category") == category, col(column))

        # Nulls form their own group, so summing over any one category covers every row.
        level_stats, metrics = save_with_metrics(
            level_stats,
            values=count("level"),
            **{
                name: F.sum(when_category(categorical_cols[0], name))
                for name in ("size", "total", "squares")
            },
            **{
                f"first_{name}": F.min(when_category(name, "level"))
                for name in categorical_cols
            },
        )
        non_reference_filters = [
            when_category(name, "level") > metrics[f"first_{name}"]
            for name in categorical_cols
        ]
        levels = level_stats.filter(coalesce(*non_reference_filters)).select(
            "category", "level", "size"
        )
        moments = (int(metrics[name] or 0) for name in ("size", "total", "squares"))
        num_reference_levels = sum(
            metrics[f"first_{name}"] is not None for name in categorical_cols
        )
        return cls(
            tuple(categorical_cols),
            numeric_col,
            levels,
            metrics["values"] - num_reference_levels,
            *moments,
        )

    @property
    def amount_spread(self) -> int:
        """The exact population variance of the numeric feature times the squared row count."""
        return self.rows * self.amount_square_sum - self.amount_sum**2

    def scaled_gap(self, difference: Column) -> Column:
        """Divide a difference by the numeric feature's population standard deviation; 0 if it is constant."""
        return difference * (
            self.rows / math.sqrt(self.amount_spread) if self.amount_spread else 0.0
        )

    def scaled_amount(self, value: Column) -> Column:
        """Return the z-score of a numeric feature value."""
        return self.scaled_gap(value - self.amount_sum / max(self.rows, 1))

    def _join_levels(
        self, df: DataFrame, levels: DataFrame, *columns: str
    ) -> DataFrame:
        temp_cols = {category: f"_{category}_level" for category in self.categories}
        for category, temp_col in temp_cols.items():
            lookup = levels.filter(col("category") == category).select(
                col("level").alias(category), struct(*columns).alias(temp_col)
            )
            df = df.join(lookup, category, "left")
        return df.withColumn("levels", array(*temp_cols.values())).drop(
            *temp_cols.values()
        )

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Add ``levels``: one ``level, size`` struct per category, null if it encodes as all zeros."""
        return self._join_levels(df, self.levels, "level", "size")

    @cached_property
    def _numbered_levels(self) -> DataFrame:
        """The levels, each with its ``position`` in the dense feature vector."""
        sort_keys = [
            array_position(lit(list(self.categories)), col("category")),
            "level",
        ]
        return materialize(
            with_position(self.levels, sort_keys, "position", self.level_count)
        )

    def feature_names(self) -> DataFrame:
        """Return ``position, name`` per feature, e.g. ``country_New_Verim``; duplicates get a numeric suffix.

        There is only one name per vector element, so a single partition is enough.
        """
        numeric_position = self.levels.sparkSession.range(
            self.level_count, self.level_count + 1, numPartitions=1
        )
        names = (
            self._numbered_levels.select(
                "position", concat_ws("_", "category", "level").alias("name")
            )
            .union(numeric_position.withColumn("name", lit(self.amount)))
            .coalesce(1)
            .withColumn("name", regexp_replace("name", r"[^\p{L}\p{N}_]+", "_"))
        )
        # Spark and most databases ignore case in column names.
        duplicate_rank = row_number().over(
            Window.partitionBy(lower("name")).orderBy("position")
        )
        while True:
            names, metrics = save_with_metrics(
                names.withColumn("copy", duplicate_rank), most=F.max("copy")
            )
            names = names.selectExpr(
                "position", "concat_ws('_', name, nullif(copy, 1)) AS name"
            )
            if metrics["most"] == 1:
                return names

    def _with_features(
        self, df: DataFrame, inactive_sql: str, active_sql: str, numeric_feature: Column
    ) -> DataFrame:
        """Add ``features``: a base vector of ``inactive_sql`` values with ``active_sql`` at the row's levels.

        The base vector is no larger than any output row, and it is replicated once per task.
        """
        num_replicas = get_shuffle_partitions(df)
        levels = self._numbered_levels.selectExpr(
            "*", f"{inactive_sql} AS off", f"{active_sql} AS on"
        )
        base_vector = expr(
            "sort_array(collect_list(struct(position, off))).off AS _blank"
        )
        base_vectors = levels.coalesce(1).agg(base_vector)
        base_vectors = base_vectors.withColumn(
            "_copy", expr(f"explode(sequence(0, {num_replicas - 1}))")
        )

        def set_indicator(vector: Column, level: Column) -> Column:
            index = level.position.cast("int")
            parts = (
                F.slice(vector, 1, index),
                array(level.on),
                F.slice(vector, index + 2, self.level_count),
            )
            return coalesce(concat(*parts), vector)

        indicators = aggregate(
            "levels", col("_blank").cast("array<double>"), set_indicator
        )
        return (
            self._join_levels(df, levels, "position", "on")
            .withColumn("_copy", pmod(F.hash(*df.columns), lit(num_replicas)))
            .join(
                broadcast_if_small(base_vectors, num_replicas * self.level_count),
                "_copy",
            )
            .select(
                *df.columns, array_append(indicators, numeric_feature).alias("features")
            )
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add the unscaled ``features`` vector."""
        return self._with_features(df, "0D", "1D", col(self.amount).cast("double"))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add ``features`` scaled by the fitted mean and population standard deviation; 0 if constant."""
        sqrt_odds = f"sqrt(size / ({self.rows} - size))"
        return self._with_features(
            df,
            f"-{sqrt_odds}",
            f"1 / {sqrt_odds}",
            self.scaled_amount(col(self.amount)),
        )
