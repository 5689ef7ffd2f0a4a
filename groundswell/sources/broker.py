"""Message log backed by a Kafka topic. Requires `spark-sql-kafka-0-10` on the cluster."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from groundswell.schema import LOG_NAME


@dataclass(frozen=True)
class Broker:
    servers: str
    topic: str = LOG_NAME

    def read_options(
        self, starting_offsets: str, max_messages: int | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
        }
        if max_messages:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return options

    def subscribe(
        self,
        spark: SparkSession,
        starting_offsets: str = "latest",
        max_messages: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. Checkpointed offsets override `starting_offsets`."""
        options = self.read_options(starting_offsets, max_messages)
        return from_broker_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic as a batch DataFrame."""
        options = self.read_options("earliest")
        return from_broker_rows(spark.read.format("kafka").options(**options).load())

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery. Resent messages keep their keys."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        return to_broker_rows(messages).writeStream.format("kafka").options(**options)


def from_broker_rows(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message log schema."""
    return df.selectExpr(
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "timestamp AS arrived_at",
        "string(key) AS message_key",
        "value AS payload",
    )


def to_broker_rows(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("message_key AS key", "payload AS value")
