"""Kafka topics and a file-backed substitute.

Topics accept ``topic, key, value, timestamp`` rows and are consumed as streams with ``RECORD_SCHEMA``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitelens.sources import filesystem
from sitelens.sources.tables import stream_files

RECORD_SCHEMA = (
    "topic_partition int, record_offset bigint, publish_time timestamp, value binary"
)

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on ``servers``, e.g. "host:9092,other:9092". Requires Spark's Kafka connector.

    ``options`` are passed to the connector (``kafka.security.protocol``, ``maxOffsetsPerTrigger``, ...).
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, records: DataFrame) -> None:
        """Append records. Kafka assigns their partitions, offsets and timestamps."""
        writer = records.select("topic", "key", "value").write
        writer.save(format="kafka", mode="append", **self._settings())

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset. Large partitions are split across tasks."""
        min_partitions = str(spark.sparkContext.defaultParallelism)
        options = self._settings(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
        )
        return spark.readStream.load(format="kafka", **options).selectExpr(
            "partition AS topic_partition",
            "offset AS record_offset",
            "timestamp AS publish_time",
            "value",
        )

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FileBackedTopic:
    """A topic stored as Parquet files under ``<folder>/<name>``, for running without a broker.

    Each producer needs its own ``partition``. A record's key, an integer encoded as a string, is used
    as its offset, so resending a record counts as a redelivery.
    """

    folder: str
    name: str
    partition: int = 0

    def send(self, records: DataFrame) -> None:
        """Append records to this producer's partition."""
        partition_records = records.select(
            lit(self.partition).alias("topic_partition"),
            col("key").cast("string").cast("bigint").alias("record_offset"),
            col("timestamp").alias("publish_time"),
            "value",
        )
        partition_records.write.mode("append").parquet(
            f"{self.folder}/{self.name}/partition-{self.partition}"
        )

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream records from all partitions, starting with the earliest."""
        if not filesystem.exists(spark, self.folder):
            raise FileNotFoundError(f"{self.folder} does not exist")
        return stream_files(
            spark, f"{self.folder}/{self.name}/partition-*", RECORD_SCHEMA
        )


Topic = KafkaTopic | FileBackedTopic


def open_topic(uri: str, name: str, partition: int = 0) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]``, or a file-backed topic for any other URI."""
    if uri.startswith(_KAFKA_SCHEME):
        return KafkaTopic(uri.removeprefix(_KAFKA_SCHEME), name)
    return FileBackedTopic(uri, name, partition)
