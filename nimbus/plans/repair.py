"""Repair what upserts never clean up: repeated Silver keys, and Gold and serving
hours that no observation supports.

Every layer is compared with what the one before it says; only dates with a
fault are rewritten. Removed rows are kept in an audit table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.audit import duplicate_keys
from nimbus.operators.latest import latest_per_key, superseded_versions
from nimbus.operators.merge import with_gold_change
from nimbus.operators.rollup import hourly_rollup
from nimbus.operators.serving import serving_form
from nimbus.plans.layers import GoldTable, SilverTable
from nimbus.schemas import DATE_PARTITION, DEFAULT_ZONE, GOLD_COLUMNS, GOLD_KEY
from nimbus.sources.serving_db import ServingTable
from nimbus.sources.tables import LayerTable

REPORT = "layer string, removed bigint, rewritten bigint"


def _dates(rows: DataFrame) -> set:
    return {r[0] for r in rows.select(DATE_PARTITION).distinct().collect()}


def _repair_silver(silver: SilverTable, audit: str) -> tuple:
    silver.settle()
    rows = silver.dated(silver.read())
    days = _dates(silver.dated(rows.join(duplicate_keys(rows), silver.rule.key, "left_semi")))
    if not days:
        return "silver", 0, 0
    faulty = silver.read_dates(list(days))
    superseded_versions(faulty).write.parquet(f"{audit}/silver")
    silver.replace_dates(latest_per_key(faulty), [])
    return "silver", silver.spark.read.parquet(f"{audit}/silver").count(), 0


def _repair_hours(table: LayerTable, wanted: DataFrame, layer: str, audit: str) -> tuple:
    """Make a table of hours hold the keys of ``wanted``, and its rows where a metric differs."""
    table.settle()
    spark, judged = table.spark, with_gold_change(table.read(), wanted).where("change <> 'unchanged'")
    judged.withColumn(DATE_PARTITION, table.rule.partition_of(judged)).write.parquet(f"{audit}/{layer}-changes")
    changes = spark.read.parquet(f"{audit}/{layer}-changes")
    days = _dates(changes)
    if not days:
        return layer, 0, 0
    gone = changes.where("change = 'target_only'")
    gone.select(*GOLD_COLUMNS).write.parquet(f"{audit}/{layer}")
    kept = table.read_dates(list(days)).join(changes.select(*GOLD_KEY), GOLD_KEY, "left_anti").select(*GOLD_COLUMNS)
    rows = kept.union(changes.where("change <> 'target_only'").select(*GOLD_COLUMNS))
    table.replace_dates(rows, sorted(days - _dates(table.dated(rows))))
    counts = changes.agg(*[F.count_if(F.expr(f"change {rule} 'target_only'")) for rule in ("=", "<>")]).first()
    return layer, *counts


def repair_job(spark: SparkSession, silver: SilverTable, gold: GoldTable, serving: ServingTable, audit: str, as_of=None,
               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Repair all three tables in order; returns the rows removed and rewritten in each.

    Silver keeps the newest version of every key. Gold then holds exactly the
    hours of its rollup, and the serving table those of Gold; a row whose
    metrics agree stays as it is, stamp included. A second repair changes
    nothing. Removed rows go to ``<audit>/silver``, ``gold`` and ``serving``,
    which must be a new folder.
    """
    report = [_repair_silver(silver, audit)]
    report.append(_repair_hours(gold, hourly_rollup(silver.read(), as_of, zone), "gold", audit))
    report.append(_repair_hours(serving, serving_form(gold.read(), zone), "serving", audit))
    return spark.createDataFrame(report, REPORT)
