"""The message topic, read as a stream or a batch, and written by the publisher.

Kafka is the production transport. A folder of Parquet files holding the
same record columns serves where no broker is reachable (offline replays,
tests); both give the same envelope schema.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.schemas import ENVELOPE_SCHEMA, TOPIC

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def from_kafka(records: DataFrame) -> DataFrame:
    """Records as Spark's Kafka source gives them, under the envelope's names."""
    return records.withColumnRenamed("timestampType", "timestamp_type").select(*ENVELOPE_COLUMNS)


@dataclass
class KafkaTopic:
    """A Kafka topic; ``options`` are passed through (``kafka.*`` security etc.)."""

    bootstrap_servers: str
    topic: str = TOPIC
    max_offsets_per_trigger: int = None
    options: dict = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", self.topic)
                  .option("startingOffsets", "earliest"))
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return from_kafka(reader.load())

    def read_batch(self, spark: SparkSession) -> DataFrame:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", self.topic)
                  .option("startingOffsets", "earliest"))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return from_kafka(reader.load())

    def publish(self, values: DataFrame, flush_timeout_ms: int = 10_000) -> None:
        """Append ``value`` (bytes) rows as keyless messages.

        Every replica must confirm (``acks=all``), the producer is idempotent,
        and a message still unsent after ``flush_timeout_ms`` fails the write.
        One request may take half of that, as Kafka wants room for a retry.
        """
        (values.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("topic", self.topic)
         .option("kafka.acks", "all")
         .option("kafka.enable.idempotence", "true")
         .option("kafka.delivery.timeout.ms", str(flush_timeout_ms))
         .option("kafka.request.timeout.ms", str(flush_timeout_ms // 2))
         .options(**self.options)
         .save())


@dataclass
class FileTopic:
    """Topic records stored as Parquet files under ``path``.

    ``glob`` selects the files (a shared folder may hold other tables);
    ``max_files_per_trigger`` bounds one micro-batch.
    """

    path: str
    glob: str = None
    max_files_per_trigger: int = None
    topic: str = TOPIC

    def _with_glob(self, reader):
        return reader.option("pathGlobFilter", self.glob) if self.glob else reader

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = self._with_glob(spark.readStream.schema(ENVELOPE_SCHEMA))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path).select(*ENVELOPE_COLUMNS)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        return self._with_glob(spark.read.schema(ENVELOPE_SCHEMA)).parquet(self.path).select(*ENVELOPE_COLUMNS)

    def publish(self, records: DataFrame) -> None:
        """Append envelope rows (``value`` and the log position columns)."""
        cols = [F.col(c) if c in records.columns else F.lit(None).cast(t.dataType).alias(c)
                for c, t in zip(ENVELOPE_COLUMNS, ENVELOPE_SCHEMA.fields)]
        records.select(*cols).write.mode("append").parquet(self.path)
