"""The tick topic, backed by either Kafka or a directory of Parquet files.

Both use the `schemas.TOPIC_RECORD` schema, so every job runs unchanged on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from ticklake import folders, schemas


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, oldest first, ignoring files deleted by retention."""
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with a single publisher and exactly-once writes."""

    path: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession, from_start: bool = False) -> DataFrame:
        """Read records as a stream. A directory has no offsets, so it is always read from the beginning."""
        return read_folder_stream(
            spark, self.path, schemas.TOPIC_RECORD, self.files_per_batch
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch DataFrame."""
        return (
            spark.read.schema(schemas.TOPIC_RECORD)
            .option("ignoreMissingFiles", True)
            .parquet(self.path)
        )

    def writer(self, records: DataFrame, run_id: str) -> DataStreamWriter:
        """Return a stream writer for encoded ticks. Only the first run to publish may write to the directory."""
        spark = records.sparkSession
        publisher_dir = f"{self.path}/_publisher"
        # The file sink would silently skip another run's batches, treating their batch IDs as already committed.
        if set(folders.list_child_names(spark, publisher_dir)) - {run_id}:
            raise ValueError(
                f"{self.path} was published to with other saved progress; use a new folder"
            )
        folders.make_folder(spark, f"{publisher_dir}/{run_id}")
        timestamped_df = records.select(
            "seq", "payload", current_timestamp().alias("sent_at")
        )
        return timestamped_df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes.

    Offsets order records only within a partition, so ticks are keyed by symbol: a symbol's offsets then
    reflect arrival order and serve as `seq`. Records also include `partition_id` and `record_offset`, which
    keep the latest prices correct even when other producers publish to the topic without keys.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, from_start: bool = False) -> DataFrame:
        """Stream the topic from the latest or earliest offset, tolerating data loss caused by retention."""
        options = self.read_options("earliest" if from_start else "latest")
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all records still retained by the broker as a batch DataFrame."""
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )

    def writer(self, records: DataFrame, run_id: str) -> DataStreamWriter:
        """Return a stream writer for encoded ticks. Any run may publish."""
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka source options. A hot symbol's partition is split across multiple tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.linger.ms": "10",
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def topic_at(address: str) -> Topic:
    """The topic at `kafka://SERVERS/NAME`. Any other address is a folder."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, topic_name = address.removeprefix("kafka://").partition("/")
    if not (servers and topic_name):
        raise ValueError(f"expected kafka://SERVERS/NAME, not {address!r}")
    return KafkaTopic(servers, topic_name)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    position_exprs = ("partition AS partition_id", "offset AS record_offset")
    return kafka_df.selectExpr(
        "offset AS seq", "value AS payload", "timestamp AS sent_at", *position_exprs
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert encoded ticks to key/value rows for the Kafka sink."""
    return records.selectExpr("symbol AS key", "payload AS value")
