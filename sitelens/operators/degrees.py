"""Node degrees of the link graph and their distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile

from sitelens.operators.links import to_bidirectional_edges

QUANTILES = {"median": 0.5, "q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}


def page_degrees(
    nodes: DataFrame, edges: DataFrame, key_col: str = "name"
) -> DataFrame:
    """Return the key column, ``out_degree`` and ``in_degree`` for every node; degrees default to 0."""
    endpoints = to_bidirectional_edges(edges).select(
        col("node").alias(key_col), "outgoing"
    )
    return (
        endpoints.unionByName(nodes.select(key_col), allowMissingColumns=True)
        .groupBy(key_col)
        .agg(
            count_if("outgoing").alias("out_degree"),
            count_if(~col("outgoing")).alias("in_degree"),
        )
    )


def unpivot_degrees(degrees: DataFrame) -> DataFrame:
    """Unpivot to ``direction, degree``, with one 'out' row and one 'in' row per node."""
    return degrees.selectExpr(
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
    )


def _histogram(degrees: DataFrame) -> DataFrame:
    """Count pages per direction and degree.

    In each direction the degrees sum to the edge count E, so at most sqrt(2E) + 1 are distinct.
    """
    return (
        unpivot_degrees(degrees)
        .groupBy("direction", "degree")
        .agg(count("*").alias("pages"))
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Return ``direction, degree, pages, cumulative_share`` for each observed degree."""
    window = Window.partitionBy("direction")
    cumulative_share = F.sum("pages").over(window.orderBy("degree")) / F.sum(
        "pages"
    ).over(window)
    return _histogram(degrees).withColumn("cumulative_share", cumulative_share)


def degree_stats(degrees: DataFrame) -> DataFrame:
    """Compute the minimum, maximum, mean and exact, linearly interpolated quantiles per direction."""
    quantiles = percentile("degree", list(QUANTILES.values()), col("pages"))
    return (
        _histogram(degrees)
        .groupBy("direction")
        .agg(
            F.min("degree").alias("min"),
            F.max("degree").alias("max"),
            expr("sum(degree * pages) / sum(pages)").alias("mean"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
