"""The refinery's jobs, each over table paths, and the end-to-end refresh.

Run order: poll and publish, Bronze (stream), Silver (stream), Gold (batch),
serving (batch). Each stage reads only what the previous one committed, so a
failing stage stops the ones after it and a rerun resumes from the last
committed state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.audit import PREVIEW_ROWS, duplicate_keys, silver_audit
from nimbus.operators.responses import accepted_documents, fetch_requests, publish_decision, rejected_responses
from nimbus.plans.layers import GoldTable, SilverTable, TouchedHours, dates_of
from nimbus.schemas import DEFAULT_ZONE, GOLD_KEY, SILVER_KEY, TOPIC
from nimbus.sources.fetch import fetch_with_retries, record_answers
from nimbus.sources.tables import write_table
from nimbus.sources.workspace import new_run_dir
from nimbus.streaming.bronze import run_bronze
from nimbus.streaming.runmode import AVAILABLE_NOW
from nimbus.streaming.silver import run_silver


class RejectedAnswers(Exception):
    """Some answers were not publishable, and the caller asked to fail then."""


def publish_job(spark: SparkSession, answers: DataFrame, topic, folder: str, topic_partitions: int = 1,
                fail_on_rejection: bool = False) -> DataFrame:
    """Publish the accepted answers to ``topic`` and quarantine the others.

    The decision on every answer is written under ``folder`` first, and the
    rejected ones with their reason to its ``rejected`` table. With
    ``fail_on_rejection`` a location that has only rejected answers then raises
    and nothing is published. A message's partition follows its location and its offset is the
    response id, where the topic leaves them to the writer. Returns the
    accepted documents.
    """
    publish_decision(answers).write.parquet(f"{folder}/decided")
    decided = spark.read.parquet(f"{folder}/decided")
    rejected_responses(decided).write.parquet(f"{folder}/rejected")
    if fail_on_rejection and (rejected := decided.groupBy("location_id").agg(F.count("reason").alias("bad"), F.count(F.lit(1)).alias("all"))
                              .where("bad = all").agg(F.sum("bad")).first()[0]):
        raise RejectedAnswers(f"{rejected} answer(s) rejected; see {folder}/rejected")
    accepted = accepted_documents(decided)
    topic.publish(accepted.select(
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(TOPIC).alias("topic"),
        F.pmod(F.xxhash64("location_id"), F.lit(topic_partitions)).cast("int").alias("partition"),
        F.col("response_id").alias("offset"),
        F.col("requested_at").alias("timestamp"),
        F.lit(0).alias("timestamp_type")))
    return accepted


def poll_job(spark: SparkSession, locations: DataFrame, topic, folder: str, fetch=fetch_with_retries,
             zone: str = DEFAULT_ZONE, fail_on_rejection: bool = False) -> DataFrame:
    """Ask the forecast service for every active location and publish the answers.

    ``fetch`` turns a table of requests into a table of answers; the answers
    are recorded under ``folder`` before anything else, so no poll is repeated.
    """
    answers = record_answers(spark, fetch(fetch_requests(locations, zone)), f"{folder}/answers")
    return publish_job(spark, answers, topic, folder, fail_on_rejection=fail_on_rejection)


def gold_job(spark: SparkSession, silver: DataFrame, gold_path: str, as_of=None,
             zone: str = DEFAULT_ZONE, show_preview: bool = True, fmt: str = "parquet") -> DataFrame:
    """Roll all of Silver up and upsert changed rows into Gold.

    Gold is created from the rollup when absent. The twenty earliest Gold
    rows are printed after the write. Returns the Gold table.
    """
    gold = GoldTable(spark, gold_path, fmt)
    gold.refresh(silver, as_of, zone)
    result = gold.read()
    if show_preview:
        result.orderBy(*GOLD_KEY).show(20, truncate=False)
    return result


def audit_job(spark: SparkSession, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Print Silver's earliest rows, its first duplicated keys and the schema; return counts.

    All duplicated keys and their counts are written to a table in a run
    folder, whose path is printed.
    """
    silver.orderBy("weather_time", "latitude", "longitude").show(20, truncate=False)
    path = f"{new_run_dir(spark, 'audit')}/duplicate_keys"
    write_table(duplicate_keys(silver), path)
    print(f"duplicated keys: all in {path}, the first {PREVIEW_ROWS} here")
    spark.read.parquet(path).orderBy(*SILVER_KEY).show(PREVIEW_ROWS, truncate=False)
    silver.printSchema()
    return silver_audit(bronze, silver)


@dataclass
class RefreshPaths:
    """Where one deployment keeps its tables and stream checkpoints, and the
    table format of all layers (``delta`` makes every upsert a transaction)."""

    bronze: str
    bronze_checkpoint: str
    silver: str
    silver_checkpoint: str
    gold: str
    fmt: str = "parquet"
    # Hours that Silver changed and later layers still miss; only incremental refreshes use it.
    touched_hours: str = None


def refresh_all(spark: SparkSession, topic, paths: RefreshPaths, sink, as_of=None,
                zone: str = DEFAULT_ZONE, max_bytes_per_trigger: int = None, incremental: bool = False) -> int:
    """One refresh through every layer, in order; returns the serving rows written.

    Bronze and Silver run as ``available-now`` streams that drain and exit;
    Gold and the serving export are batch steps. An exception in any stage
    propagates and the later stages do not run; the next refresh goes on from
    there. Call :func:`poll_job` before it to refresh from the forecast service.

    By default Gold is rolled up from all of Silver. An ``incremental`` refresh
    recomputes and exports only the hours that Silver changed, and reads and
    writes only their dates: the choice for a frequent schedule. These hours
    are forgotten only after the export.
    """
    if incremental and not paths.touched_hours:
        raise ValueError("an incremental refresh needs a place for touched_hours")
    touched = TouchedHours(spark, paths.touched_hours, zone) if incremental else None
    run_bronze(spark, topic, paths.bronze, paths.bronze_checkpoint, AVAILABLE_NOW, paths.fmt)
    run_silver(spark, paths.bronze, paths.silver, paths.silver_checkpoint, AVAILABLE_NOW,
               zone, max_bytes_per_trigger, fmt=paths.fmt, touched=touched)
    silver = SilverTable(spark, paths.silver, paths.fmt)
    if not incremental:
        gold = gold_job(spark, silver.read(), paths.gold, as_of, zone, show_preview=False, fmt=paths.fmt)
        return sink.export(spark, gold, zone)
    hours, gold = touched.read(), GoldTable(spark, paths.gold, paths.fmt)
    if hours.isEmpty():
        return 0
    gold.refresh_hours(silver, hours, as_of, zone)
    written = sink.export(spark, gold.read_dates(dates_of(hours)).join(hours, GOLD_KEY, "left_semi"), zone)
    touched.forget()
    return written
