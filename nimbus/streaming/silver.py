"""Bronze to Silver: clean each micro-batch and upsert it newer-wins.

Cleaning is stateless; the state lives in the Silver table itself, so there
is no watermark and no lateness limit: a message weeks late still inserts or
corrects its observation. The checkpoint records progress only after a
batch's upsert returns, and a replayed batch changes nothing, so a crash at
any point leaves Silver as one uninterrupted run would.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from nimbus.operators.clean import clean_observations
from nimbus.plans.layers import SilverTable, TouchedHours
from nimbus.schemas import DEFAULT_ZONE
from nimbus.streaming.bronze import bronze_stream_schema
from nimbus.streaming.runmode import CONTINUOUS, apply_trigger, check_run_mode


# Each task sorts what it has parsed, to keep the newest versions. Bronze files
# are small for the rows they hold: 1 MB of them gives some 20 MB to sort.
SPLIT_CONF, BRONZE_SPLIT = "spark.sql.files.maxPartitionBytes", "16m"


def reading_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read ``BRONZE_SPLIT`` at most."""
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(SPLIT_CONF, min(spark.conf.get(SPLIT_CONF), BRONZE_SPLIT, key=in_bytes))
    return own


class StopAfterBatches(Exception):
    """Raised inside a micro-batch, after its upsert, to end a run early.

    The batch's progress is not recorded, so a restart replays it; the
    upsert is idempotent and the replay changes nothing.
    """


def start_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                 mode: str = CONTINUOUS, zone: str = DEFAULT_ZONE, max_bytes_per_trigger: int = None,
                 stop_after_batches: int = None, fmt: str = "parquet", interval: str = None,
                 touched: TouchedHours = None) -> StreamingQuery:
    """Start the Silver stream over the Bronze table at ``bronze_path``.

    ``max_bytes_per_trigger`` bounds one micro-batch. Each batch costs a
    merge of the dates it touches, so few large batches are cheapest; give a
    continuous stream an ``interval`` ("5 minutes"). The hours that change are
    noted in ``touched``, if given.
    """
    check_run_mode(mode)
    reader = reading_session(spark).readStream.format(fmt)
    if fmt == "parquet":
        reader = reader.schema(bronze_stream_schema())
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    valid = clean_observations(reader.load(bronze_path), zone)
    silver = SilverTable(spark, silver_path, fmt, touched)
    done = {"batches": 0}

    def upsert(batch_df, batch_id):
        stream = batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")  # one for each checkpoint
        silver.upsert_batch(batch_df, f"{stream}-{batch_id}")
        done["batches"] += 1
        if stop_after_batches and done["batches"] >= stop_after_batches:
            raise StopAfterBatches(f"stopped after {done['batches']} micro-batches")

    writer = valid.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, mode, interval).start()


def run_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
               mode: str = CONTINUOUS, zone: str = DEFAULT_ZONE, max_bytes_per_trigger: int = None,
               stop_after_batches: int = None, fmt: str = "parquet", interval: str = None, touched: TouchedHours = None) -> bool:
    """Run the Silver stream; returns False when it ended early on request."""
    query = start_silver(spark, bronze_path, silver_path, checkpoint, mode, zone,
                         max_bytes_per_trigger, stop_after_batches, fmt, interval, touched)
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if StopAfterBatches.__name__ in str(exc):
            return False
        raise
    return True
