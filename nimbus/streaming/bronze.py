"""Topic to Bronze: every record kept unparsed, appended, exactly once.

The file sink commits each micro-batch to its metadata log only after the
files are written, and the checkpoint records the topic position, so a
restart with the same checkpoint reads only new records and an interrupted
batch leaves no visible rows.

Each micro-batch leaves small files. :func:`compact_bronze` merges them into
few large ones beside the stream's own, in a folder that streams pass over, and
:func:`read_bronze` reads the merged files in their place. The small ones stay
for streams that have yet to read them; the storage's retention may remove them
once every stream has.
"""

import math
import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nimbus.functions.timeutil import utc_date
from nimbus.operators.envelope import decode_envelope
from nimbus.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from nimbus.sources.tables import COMPLETE, write_dates_side_by_side
from nimbus.sources.workspace import entry_names, write_marker
from nimbus.streaming.runmode import CONTINUOUS, apply_trigger, check_run_mode

# Bronze is partitioned by the UTC date of the log time, for pruning and retention.
INGEST_DATE = "ingest_date"
# Folder of merged files within Bronze.
COMPACTED = "_compacted"


def start_bronze(spark: SparkSession, topic, bronze_path: str, checkpoint: str,
                 mode: str = CONTINUOUS, fmt: str = "parquet", interval: str = None) -> StreamingQuery:
    """Start the Bronze stream from ``topic`` (a KafkaTopic or FileTopic).

    Every micro-batch writes at least one file for each log date, so give a
    continuous stream an ``interval`` ("5 minutes") on a busy topic.
    """
    check_run_mode(mode)
    write_dates_side_by_side(spark)
    bronze = decode_envelope(topic.read_stream(spark)).withColumn(
        INGEST_DATE, utc_date(F.col("kafka_timestamp")))
    writer = (bronze.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("compression", "zstd")  # raw documents take half the space of the default
              .partitionBy(INGEST_DATE))
    return apply_trigger(writer, mode, interval).start(bronze_path)


def run_bronze(spark: SparkSession, topic, bronze_path: str, checkpoint: str,
               mode: str = CONTINUOUS, fmt: str = "parquet", interval: str = None) -> None:
    """Run the Bronze stream until it stops (``available-now``: until drained)."""
    start_bronze(spark, topic, bronze_path, checkpoint, mode, fmt, interval).awaitTermination()


def _compactions(spark: SparkSession, bronze_path: str) -> list[str]:
    """Folders of complete compactions."""
    folders = [f"{bronze_path}/{COMPACTED}/{name}" for name in entry_names(spark, f"{bronze_path}/{COMPACTED}")]
    return [folder for folder in folders if COMPLETE in entry_names(spark, folder)]


def _small_files(spark: SparkSession, bronze_path: str, compactions: list[str]) -> list[str]:
    """Files of committed micro-batches that no compaction has merged."""
    merged = {r.name for r in spark.read.parquet(*[f"{c}/merged" for c in compactions]).collect()} if compactions else set()
    files = [urllib.parse.unquote(f) for f in spark.read.parquet(bronze_path).inputFiles()]
    return [f for f in files if f.rsplit("/", 1)[-1] not in merged]


def read_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """Bronze as a batch: only the micro-batches the sink committed, from the
    merged files where there are such."""
    compactions = _compactions(spark, bronze_path) if fmt == "parquet" else []
    if not compactions:
        return spark.read.format(fmt).load(bronze_path).select(*BRONZE_COLUMNS)
    rows = spark.read.parquet(*[f"{c}/rows" for c in compactions]).select(*BRONZE_COLUMNS)
    small = _small_files(spark, bronze_path, compactions)
    return rows.union(spark.read.schema(BRONZE_SCHEMA).parquet(*small).select(*BRONZE_COLUMNS)) if small else rows


def in_log_order(rows: DataFrame, files: int) -> DataFrame:
    """Bronze rows in ``files`` parts by date and log position. Within a part they
    are not sorted: that takes many times a file's size in one task's memory."""
    order = [utc_date(F.col("kafka_timestamp")), "partition", "offset"]
    return rows.repartitionByRange(files, *order)


def compact_bronze(spark: SparkSession, bronze_path: str, file_bytes: int = 512 << 20) -> int:
    """Merge the small files left since the last compaction into files of about
    ``file_bytes``; returns how many were merged.

    No record is lost, repeated or changed. A compaction counts once it is
    complete, so an interrupted one changes nothing, and the next one starts
    over. Streams into and out of Bronze may run meanwhile.
    """
    small = _small_files(spark, bronze_path, _compactions(spark, bronze_path))
    if len(small) < 2:
        return 0
    size = spark.read.format("binaryFile").load(small).agg(F.sum("length")).first()[0]
    target = f"{bronze_path}/{COMPACTED}/{uuid.uuid4().hex}"
    in_log_order(spark.read.schema(BRONZE_SCHEMA).parquet(*small), math.ceil(size / file_bytes)).write.parquet(f"{target}/rows")
    spark.createDataFrame([(f.rsplit("/", 1)[-1],) for f in small], "name string").coalesce(1).write.parquet(f"{target}/merged")
    write_marker(spark, f"{target}/{COMPLETE}")
    return len(small)


def bronze_stream_schema():
    """Bronze columns plus the partition column, for reading Bronze as a stream."""
    return T.StructType(BRONZE_SCHEMA.fields + [T.StructField(INGEST_DATE, T.DateType())])
