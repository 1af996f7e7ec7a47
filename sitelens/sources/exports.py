"""Export results as text and CSV for users and downstream tools."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, expr, lit, sequence

from sitelens.sources import filesystem


def write_topk(
    spark: SparkSession, ranking: Iterable[tuple[str, int]], path: str
) -> None:
    """Write a short top-k ranking as one line like ``[('a', 3), ('b', 2)]``, overwriting any existing file."""
    filesystem.write_text(spark, path, f"{list(ranking)!r}\n")


def write_predictions(predictions: DataFrame, output_dir: str) -> None:
    """Write RFC 4180 CSV files with a header, preserving whitespace and escaping quotes by doubling them."""
    predictions.write.csv(
        output_dir,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_wide_csv(
    column_names: DataFrame, df: DataFrame, output_dir: str, files: int
) -> None:
    """Write CSV files with a header, for data too wide for Spark to plan as individual columns.

    ``column_names`` has columns ``position, name``, and the first column of ``df`` holds each row's
    values as an array of strings. Names and values must not require quoting. Any other columns of
    ``df`` are not written; they salt the partition hash to distribute identical rows across files.
    """
    header = column_names.agg(
        expr("array_join(sort_array(collect_list(struct(position, name))).name, ',')")
    )
    headers = header.select("*", lit(0), explode(sequence(lit(0), lit(files - 1))))
    lines = df.select(array_join(df.columns[0], ",").alias("line"), *df.columns[1:])
    lines = lines.selectExpr(
        "line", "1 AS place", f"pmod(hash(*), {files}) AS file"
    ).union(headers)
    partitioned_lines = lines.repartitionById(files, col("file")).sortWithinPartitions(
        "place"
    )
    # Use a tab delimiter so each comma-separated line is written as a single unquoted field.
    partitioned_lines.select("line").write.csv(output_dir, sep="\t")
