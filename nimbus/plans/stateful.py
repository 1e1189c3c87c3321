"""Named queries that write tables or run streams, each ``(spark, folder) -> DataFrame``.

Every run works in a fresh folder under the session's checkpoint directory,
starting from copies of the folder's layer tables, and returns the table it
wrote, read back from storage.
"""

import math
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.timeutil import utc_date
from nimbus.operators import clean, latest, merge, responses, rollup
from nimbus.operators.polling import RETRIES, polling_rounds
from nimbus.plans.catalog import Tables
from nimbus.plans.jobs import RefreshPaths, audit_job, gold_job, poll_job, publish_job, refresh_all
from nimbus.plans.layers import GoldTable, SilverTable
from nimbus.plans.queries import DEFAULT_AS_OF
from nimbus.plans.repair import repair_job
from nimbus.schemas import DEFAULT_ZONE, GOLD_COLUMNS
from nimbus.sources.fetch import recorded_answers
from nimbus.sources.serving_db import ServingTable, TableServingSink
from nimbus.sources.tables import SwapInterrupted, interrupted_swap, table_bytes, write_table
from nimbus.sources.topic import FileTopic
from nimbus.sources.workspace import delete_own_path, new_run_dir
from nimbus.streaming.bronze import compact_bronze, read_bronze, run_bronze, start_bronze
from nimbus.streaming.runmode import AVAILABLE_NOW
from nimbus.streaming.silver import run_silver

def feed_topic(folder: str) -> FileTopic:
    """The folder's feed table as a topic source. A stream takes a pattern, but
    not a path, for a table that may be one file or a folder of files."""
    return FileTopic(f"{folder}/{Tables.FEED}.parque[t]")


def _ingest(spark: SparkSession, folder: str, run: str) -> str:
    """Drain the feed into a Bronze table under ``run``; return its path."""
    bronze = f"{run}/bronze"
    run_bronze(spark, feed_topic(folder), bronze, f"{run}/checkpoints/bronze", AVAILABLE_NOW)
    return bronze


def _silver_from(spark: SparkSession, rows: DataFrame, path: str) -> SilverTable:
    silver = SilverTable(spark, path)
    silver.create_from(rows)
    return silver


def _gold_from(spark: SparkSession, rows: DataFrame, path: str) -> GoldTable:
    gold = GoldTable(spark, path)
    gold.create_from(rows)
    return gold


# --- Bronze ---------------------------------------------------------------

def bronze_ingest(spark, folder):
    """Stream the feed into an append-only Bronze table and return it."""
    run = new_run_dir(spark, "bronze")
    return read_bronze(spark, _ingest(spark, folder, run))


def wait_for_batches(query, batches: int, seconds: float = 120) -> None:
    """Wait until ``batches`` micro-batches with rows are committed, or the
    stream is idle, stopped or out of time."""
    deadline = time.time() + seconds
    while query.isActive and time.time() < deadline:
        rows = [p["numInputRows"] for p in query.recentProgress]
        if sum(n > 0 for n in rows) >= batches or 0 in rows:
            return
        time.sleep(0.1)


def topic_in_parts(spark, folder, run, parts: int = 12, file_bytes: int = 32 << 20) -> FileTopic:
    """The feed as a topic that arrives in up to ``parts`` micro-batches, each
    with some stretches of its log: a table in one file would arrive at once.
    A part of a large feed lies in several files, each from about ``file_bytes``
    of the feed, so that no task handles a whole part."""
    t = Tables(spark, folder)
    files = math.ceil(table_bytes(spark, t.path(t.FEED)) / parts / file_bytes)
    t.feed().repartitionByRange(parts * files, "partition", "offset").write.parquet(f"{run}/topic")
    return FileTopic(f"{run}/topic", max_files_per_trigger=files)


def bronze_resume(spark, folder, first_run_batches: int = 2) -> DataFrame:
    """Stop the Bronze stream part way, resume it from its checkpoint and
    return the table: every record once, as one uninterrupted run leaves it."""
    run = new_run_dir(spark, "bronze-resume")
    topic = topic_in_parts(spark, folder, run)
    checkpoint = f"{run}/checkpoints/bronze"
    query = start_bronze(spark, topic, f"{run}/bronze", checkpoint)
    wait_for_batches(query, first_run_batches)
    query.stop()
    run_bronze(spark, topic, f"{run}/bronze", checkpoint, AVAILABLE_NOW)
    return read_bronze(spark, f"{run}/bronze")


def bronze_compaction(spark, folder, file_bytes: int = 512 << 20):
    """Fill Bronze in several micro-batches, merge its small files and return it."""
    run = new_run_dir(spark, "bronze-compaction")
    run_bronze(spark, topic_in_parts(spark, folder, run), f"{run}/bronze", f"{run}/checkpoints/bronze", AVAILABLE_NOW)
    merged = compact_bronze(spark, f"{run}/bronze", file_bytes)
    compacted = read_bronze(spark, f"{run}/bronze")
    print(f"bronze compaction: {merged} file(s) merged, {len(compacted.inputFiles())} left to read")
    return compacted


# --- Silver ---------------------------------------------------------------

def silver_bootstrap(spark, folder, zone=DEFAULT_ZONE):
    """Create Silver from the feed when no Silver table exists yet."""
    run = new_run_dir(spark, "silver-bootstrap")
    silver = SilverTable(spark, f"{run}/silver")
    silver.upsert_batch(clean.clean_observations(Tables(spark, folder).bronze(), zone))
    return silver.read()


def silver_refresh(spark, folder, zone=DEFAULT_ZONE):
    """Stream Bronze into a Silver table that starts as the folder's Silver."""
    run = new_run_dir(spark, "silver-refresh")
    bronze = _ingest(spark, folder, run)
    silver = _silver_from(spark, Tables(spark, folder).observations(), f"{run}/silver")
    run_silver(spark, bronze, silver.path, f"{run}/checkpoints/silver", AVAILABLE_NOW, zone)
    return silver.read()


def silver_resume(spark, folder, zone=DEFAULT_ZONE, first_run_batches: int = 2, max_bytes_per_trigger: int = None):
    """Stop the Silver stream after some micro-batches, then resume it.

    The first run ends right after a batch's upsert and before its progress
    is recorded, so the restart goes on after the batches before it, replays
    that batch and must change nothing. Unless ``max_bytes_per_trigger`` is
    given, a micro-batch takes a third of Bronze, or one file if that is more.
    A feed with fewer batches drains in the first run.
    """
    run = new_run_dir(spark, "silver-resume")
    bronze = _ingest(spark, folder, run)
    silver = _silver_from(spark, Tables(spark, folder).observations(), f"{run}/silver")
    checkpoint = f"{run}/checkpoints/silver"
    max_bytes_per_trigger = max_bytes_per_trigger or table_bytes(spark, bronze) // 3 + 1
    run_silver(spark, bronze, silver.path, checkpoint, AVAILABLE_NOW, zone, max_bytes_per_trigger, first_run_batches)
    run_silver(spark, bronze, silver.path, checkpoint, AVAILABLE_NOW, zone, max_bytes_per_trigger)
    return silver.read()


def silver_replay(spark, folder, zone=DEFAULT_ZONE, replay_checkpoint: str = None):
    """Run the Silver stream to the end, then replay all of Bronze into that
    Silver with a fresh checkpoint (``replay_checkpoint``)."""
    run = new_run_dir(spark, "silver-replay")
    bronze = _ingest(spark, folder, run)
    silver = _silver_from(spark, Tables(spark, folder).observations(), f"{run}/silver")
    run_silver(spark, bronze, silver.path, f"{run}/checkpoints/silver", AVAILABLE_NOW, zone)
    run_silver(spark, bronze, silver.path, replay_checkpoint or f"{run}/checkpoints/replay", AVAILABLE_NOW, zone)
    return silver.read()


def silver_incremental_batches(spark, folder, zone=DEFAULT_ZONE):
    """Apply the feed one UTC log-date batch at a time, in date order.

    The feed is cleaned once into a table partitioned by log date; each batch
    then reads only its own partition, and is added to Silver without rewriting
    the many dates its late messages lie on.
    """
    run = new_run_dir(spark, "silver-batches")
    t = Tables(spark, folder)
    silver = _silver_from(spark, t.observations(), f"{run}/silver")
    by_day = f"{run}/clean_by_day"
    (clean.clean_observations(t.bronze(), zone)
     .withColumn("_log_date", utc_date(F.col("kafka_timestamp")))
     .write.partitionBy("_log_date").parquet(by_day))
    batches = spark.read.parquet(by_day)
    dates = sorted(r[0] for r in batches.select("_log_date").distinct().collect())
    for day in dates:
        silver.add_batch(batches.where(F.col("_log_date") == day).drop("_log_date"))
    delete_own_path(spark, by_day)
    return silver.read()


# --- Gold -----------------------------------------------------------------

def gold_bootstrap(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Create Gold from Silver when no Gold table exists yet."""
    run = new_run_dir(spark, "gold-bootstrap")
    gold = GoldTable(spark, f"{run}/gold")
    gold.refresh(Tables(spark, folder).observations(), as_of, zone)
    return gold.read()


def gold_refresh(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """The Gold job over the folder's Silver, into a copy of its Gold."""
    run = new_run_dir(spark, "gold-refresh")
    t = Tables(spark, folder)
    _gold_from(spark, t.gold(), f"{run}/gold")
    return gold_job(spark, t.observations(), f"{run}/gold", as_of, zone)


def _feed_versions(spark, folder, run, zone) -> DataFrame:
    """The feed's newest valid versions, parsed and reduced once into a table."""
    write_table(latest.latest_per_key(clean.clean_observations(Tables(spark, folder).bronze(), zone)), f"{run}/versions")
    return spark.read.parquet(f"{run}/versions")


def gold_incremental_refresh(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Upsert the feed into Silver, then recompute only the touched hours."""
    run = new_run_dir(spark, "gold-incremental")
    t = Tables(spark, folder)
    silver, source = _silver_from(spark, t.observations(), f"{run}/silver"), _feed_versions(spark, folder, run, zone)
    write_table(merge.touched_hours(silver.read(), source, zone), f"{run}/touched")
    silver.upsert_batch(source)
    touched = spark.read.parquet(f"{run}/touched")
    gold = _gold_from(spark, t.gold(), f"{run}/gold")
    gold.refresh_hours(silver, touched, as_of, zone)
    for name in ("versions", "touched", "silver"):
        delete_own_path(spark, f"{run}/{name}")
    return gold.read()


def late_corrections(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Feed through Silver into Gold; report the Gold rows inserted or revised."""
    run = new_run_dir(spark, "late-corrections")
    t = Tables(spark, folder)
    silver = _silver_from(spark, t.observations(), f"{run}/silver")
    silver.upsert_batch(clean.clean_observations(t.bronze(), zone))
    gold = _gold_from(spark, t.gold(), f"{run}/gold")
    write_table(merge.gold_changes(gold.read(), rollup.hourly_rollup(silver.read(), as_of, zone)), f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes").select(*GOLD_COLUMNS, "change")
    gold.upsert(changes)
    for name in ("silver", "gold"):
        delete_own_path(spark, f"{run}/{name}")
    return changes


# --- Serving --------------------------------------------------------------

def serving_export(spark, folder, zone=DEFAULT_ZONE):
    """Export the folder's Gold into a copy of its serving table."""
    run = new_run_dir(spark, "serving-export")
    t = Tables(spark, folder)
    sink = TableServingSink(f"{run}/serving", f"{run}/staging")
    sink.create_from(t.serving())
    affected = sink.export(spark, t.gold(), zone)
    print(f"serving upsert: {affected} row(s) affected")
    return sink.read(spark)


def serving_bootstrap(spark, folder, zone=DEFAULT_ZONE):
    """First export into a serving store that has no serving table yet."""
    run = new_run_dir(spark, "serving-bootstrap")
    sink = TableServingSink(f"{run}/serving", f"{run}/staging")
    affected = sink.export(spark, Tables(spark, folder).gold(), zone)
    print(f"serving upsert: {affected} row(s) affected")
    return sink.read(spark)


def _copies(spark, folder, run) -> tuple[RefreshPaths, TableServingSink]:
    """A deployment under ``run`` that starts with the folder's layer tables."""
    t = Tables(spark, folder)
    paths = RefreshPaths(bronze=f"{run}/bronze", bronze_checkpoint=f"{run}/checkpoints/bronze",
                         silver=f"{run}/silver", silver_checkpoint=f"{run}/checkpoints/silver",
                         gold=f"{run}/gold", touched_hours=f"{run}/touched-hours")
    _silver_from(spark, t.observations(), paths.silver)
    _gold_from(spark, t.gold(), paths.gold)
    sink = TableServingSink(f"{run}/serving", f"{run}/staging")
    sink.create_from(t.serving())
    return paths, sink


def _served(spark, paths, sink) -> DataFrame:
    """The serving table, once nothing else of the run is needed."""
    for path in (paths.bronze, paths.silver, paths.gold, sink.staging_path):
        delete_own_path(spark, path)
    return sink.read(spark)


def _refresh_copies(spark, folder, run, topic, as_of, zone, incremental=False) -> DataFrame:
    """Refresh copies of the folder's layers from ``topic``; the serving table."""
    paths, sink = _copies(spark, folder, run)
    refresh_all(spark, topic, paths, sink, as_of, zone, incremental=incremental)
    return _served(spark, paths, sink)


def end_to_end_refresh(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Bronze, Silver, Gold and serving in order, from copies of the folder's layers."""
    return _refresh_copies(spark, folder, new_run_dir(spark, "refresh"), feed_topic(folder), as_of, zone)


def incremental_refresh(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """The frequent scheduled run: as the whole refresh, but only hours that the
    new messages touch are recomputed and exported."""
    return _refresh_copies(spark, folder, new_run_dir(spark, "incremental"), feed_topic(folder), as_of, zone, incremental=True)


def refresh_after_crash(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """A drill: the refresh dies half-way through its write of Silver, of Gold
    and of the serving table, and is started again each time. The result is
    that of an undisturbed refresh."""
    run = new_run_dir(spark, "crash-drill")
    paths, sink = _copies(spark, folder, run)
    for table in (paths.silver, paths.gold, sink.path):
        with interrupted_swap(table):
            try:
                refresh_all(spark, feed_topic(folder), paths, sink, as_of, zone)
            except (SwapInterrupted, StreamingQueryException) as stopped:
                if SwapInterrupted.__name__ not in repr(stopped) + str(stopped):
                    raise
    refresh_all(spark, feed_topic(folder), paths, sink, as_of, zone)
    return _served(spark, paths, sink)


def repair_layers(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Repair copies of the folder's layers and return the serving table; the
    rows removed and rewritten are printed."""
    run = new_run_dir(spark, "repair")
    paths, sink = _copies(spark, folder, run)
    repair_job(spark, SilverTable(spark, paths.silver), GoldTable(spark, paths.gold), ServingTable(spark, sink.path), f"{run}/audit",
               as_of, zone).show()
    return sink.read(spark)


def poll_to_serving(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE, fetch=None, fail_on_rejection=False):
    """The whole scheduled run: poll every active location, publish the good
    answers and carry them through every layer into the serving table.

    ``fetch`` turns requests into answers; without one the folder's recorded
    responses answer.
    """
    run = new_run_dir(spark, "poll-to-serving")
    t, topic = Tables(spark, folder), FileTopic(f"{run}/topic")
    poll_job(spark, t.locations(), topic, f"{run}/poll", fetch or recorded_answers(t.responses()), zone, fail_on_rejection)
    return _refresh_copies(spark, folder, run, topic, as_of, zone)


def fetch_observations(spark, folder, zone=DEFAULT_ZONE, fetch=None):
    """Each answer to one request per active location, as raw JSON.

    ``fetch`` is the forecast service; without one the newest recorded response
    of each location answers, and a 404 where there is none.
    """
    t = Tables(spark, folder)
    answers = (fetch or recorded_answers(t.responses(), newest_only=True))(responses.fetch_requests(t.locations(), zone))
    return answers.select("location_id", "status", F.col("body").alias("raw_json"))


# --- Audits and quarantines -----------------------------------------------

def silver_audit(spark, folder):
    """The manual audit: prints Silver's preview, duplicates and schema."""
    t = Tables(spark, folder)
    return audit_job(spark, t.feed(), t.observations())


def rejected_observations(spark, folder, zone=DEFAULT_ZONE):
    """Write the records the cleaning rules reject to a quarantine table."""
    run = new_run_dir(spark, "quarantine")
    write_table(clean.rejected_observations(Tables(spark, folder).bronze(), zone), f"{run}/rejected")
    return spark.read.parquet(f"{run}/rejected")


def rejected_responses(spark, folder):
    """Write the poll answers that are not published to a quarantine table."""
    run = new_run_dir(spark, "quarantine")
    decided = responses.publish_decision(Tables(spark, folder).responses())
    write_table(responses.rejected_responses(decided), f"{run}/rejected")
    return spark.read.parquet(f"{run}/rejected")


def poll_and_publish(spark, folder, topic=None, topic_partitions: int = 12):
    """Publish accepted poll answers to the topic; quarantine the rest.
    ``topic`` defaults to a file topic in the run folder."""
    run = new_run_dir(spark, "publish")
    return publish_job(spark, Tables(spark, folder).responses(), topic or FileTopic(f"{run}/topic"), run, topic_partitions)


def retrying_poll(spark, folder, retries: int = RETRIES):
    """Polling rounds with retries over all active locations, answered by the
    recorded responses in the order of their requests, without waiting."""
    run, t = new_run_dir(spark, "retrying-poll"), Tables(spark, folder)
    answers = recorded_answers(t.responses())(responses.fetch_requests(t.locations(), DEFAULT_ZONE))
    write_table(responses.publish_decision(answers), f"{run}/decided")
    return polling_rounds(spark.read.parquet(f"{run}/decided"), retries)
