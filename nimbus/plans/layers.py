"""The Silver and Gold tables and the upserts that maintain them."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.timeutil import hour_in_zone, utc_date
from nimbus.operators.latest import latest_per_key
from nimbus.operators.merge import gold_changes, merge_changed_only, merge_newer_wins, silver_changes
from nimbus.operators.rollup import hourly_rollup
from nimbus.schemas import (
    DEFAULT_ZONE,
    GOLD_COLUMNS,
    GOLD_KEY,
    GOLD_METRICS,
    GOLD_SCHEMA,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_SCHEMA,
)
from nimbus.sources.tables import COMPLETE, DELTA, LayerTable, UpsertRule, read_table, table_bytes, upsert_whole
from nimbus.sources.workspace import delete_own_path, entry_names, write_marker

NEWER_WINS = UpsertRule(
    SILVER_KEY, SILVER_COLUMNS, silver_changes, merge_newer_wins,
    "(s.kafka_timestamp, s.offset, s.partition) > (t.kafka_timestamp, t.offset, t.partition)",
    lambda rows: utc_date(rows["weather_time"]))
CHANGED_ONLY = UpsertRule(
    GOLD_KEY, GOLD_COLUMNS, gold_changes, merge_changed_only,
    " OR ".join(f"NOT (t.{m} <=> s.{m})" for m in GOLD_METRICS),
    lambda rows: utc_date(rows["hour"]))

# A Gold hour and the observations in it can sit on neighbouring UTC dates
# in zones whose offset is not a whole hour.
_DAY_SPAN = (datetime.timedelta(days=-1), datetime.timedelta(0), datetime.timedelta(days=1))

# Batches that wait beside Silver's dates, and the mark on one that is merged into them.
BATCHES, MERGED = "_batches", "_merged"


def dates_of(hours: DataFrame) -> list:
    """The UTC dates of a table of hours: at most one per calendar day."""
    return [r[0] for r in hours.select(utc_date(F.col("hour"))).distinct().collect()]


class TouchedHours:
    """The Gold keys whose hour Silver upserts have changed since the last
    :meth:`forget`, handed from the Silver stream to the Gold step.

    Keys are noted before Silver changes, so a crash in between loses none; a
    key that is noted twice, or for nothing, is only recomputed.
    """

    def __init__(self, spark: SparkSession, path: str, zone: str = DEFAULT_ZONE):
        self.spark, self.path, self.zone = spark, path, zone

    def note(self, silver_keys: DataFrame) -> None:
        """Add the hours of Silver keys that are about to be written."""
        (silver_keys.select(hour_in_zone(F.col("weather_time"), self.zone).alias("hour"), "latitude", "longitude").distinct()
         .write.mode("append").parquet(self.path))

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, GOLD_SCHEMA).select(*GOLD_KEY).distinct()

    def forget(self) -> None:
        """Start anew, once everything after Silver is written."""
        self.spark.createDataFrame([], GOLD_SCHEMA).select(*GOLD_KEY).write.mode("overwrite").parquet(self.path)


class SilverTable(LayerTable):
    """One row per observation key, partitioned by the UTC date of its time.
    With ``touched`` every upsert notes the hours it changes there.

    Late messages spread a batch over many dates, and :meth:`upsert_batch`
    rewrites each of them. Where many batches follow one another,
    :meth:`add_batch` writes only the batch; readers of this class merge it in.
    """

    rule, schema = NEWER_WINS, SILVER_SCHEMA

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", touched: TouchedHours = None):
        super().__init__(spark, path, fmt)
        self.touched = touched
        self._own_batches = set()

    def _waiting_batches(self) -> list[str]:
        """Folders of complete batches that the table's dates still lack."""
        if self.fmt == DELTA:
            return []
        folders = [f"{self.path}/{BATCHES}/{name}" for name in entry_names(self.spark, f"{self.path}/{BATCHES}")]
        marks = {folder: entry_names(self.spark, folder) for folder in folders}
        return [folder for folder in folders if COMPLETE in marks[folder] and MERGED not in marks[folder]]

    def _with_batches(self, stored: DataFrame, dates: list = None) -> DataFrame:
        waiting = self._waiting_batches()
        if not waiting:
            return stored
        added = self.spark.read.parquet(*waiting)
        if dates is not None:
            added = added.where(self.rule.partition_of(added).isin(dates))
        return merge_newer_wins(stored, latest_per_key(added))

    def read(self) -> DataFrame:
        return self._with_batches(super().read())

    def read_dates(self, dates: list) -> DataFrame:
        return self._with_batches(super().read_dates(dates), dates)

    def settle(self) -> str | None:
        """Merge the waiting batches into the table's dates, after any swap that a crash cut off."""
        completed = super().settle()
        if waiting := self._waiting_batches():
            self._upsert(latest_per_key(self.spark.read.parquet(*waiting)), self.touched and self.touched.note)
            for folder in waiting:
                write_marker(self.spark, f"{folder}/{MERGED}")
                if folder in self._own_batches:
                    delete_own_path(self.spark, folder)
        return completed

    def add_batch(self, clean_batch: DataFrame) -> None:
        """Apply a batch as :meth:`upsert_batch` does, at the cost of the batch alone.

        It counts as soon as it is written. Once the waiting batches are as
        large as the table they are merged into its dates, so the table is
        rewritten only each time its input has doubled.
        """
        if self.fmt == DELTA or not self.exists():
            self.upsert_batch(clean_batch)
            return
        folder = f"{self.path}/{BATCHES}/{uuid.uuid4().hex}"
        latest_per_key(clean_batch).write.parquet(folder)
        self._own_batches.add(folder)
        write_marker(self.spark, f"{folder}/{COMPLETE}")
        if table_bytes(self.spark, *self._waiting_batches()) >= table_bytes(self.spark, self.path):
            self.settle()

    def upsert_batch(self, clean_batch: DataFrame, batch: str = None) -> bool:
        """Apply a batch of clean observations newer-wins.

        The batch is reduced to its newest version per key first. An empty
        batch writes nothing and creates no table. A batch applied twice
        changes nothing the second time. Returns whether anything was written.

        ``batch`` is a name that only this batch has. When a crash cut off the
        swap of that very batch, all of it is merged already, and finishing the
        swap is all that is left to do.
        """
        completed = self.settle()
        if batch and completed == batch:
            return True
        return self._upsert(latest_per_key(clean_batch), self.touched and self.touched.note, batch)


class GoldTable(LayerTable):
    """One row per (hour, location), partitioned by the UTC date of the hour."""

    rule, schema = CHANGED_ONLY, GOLD_SCHEMA

    def upsert(self, fresh: DataFrame) -> bool:
        """Changed-only upsert of rollup rows; creates the table when absent.
        Returns whether anything was written."""
        return self._upsert(fresh)

    def refresh(self, silver: DataFrame, as_of=None, zone: str = DEFAULT_ZONE) -> bool:
        """Roll all of Silver up and upsert the result."""
        if self.fmt == DELTA or not self.exists():
            return self.upsert(hourly_rollup(silver, as_of, zone))
        return upsert_whole(self.spark, self.path, hourly_rollup(silver, as_of, zone, ["hour"]), self.rule)

    def refresh_hours(self, silver: SilverTable, hours: DataFrame, as_of=None, zone: str = DEFAULT_ZONE) -> bool:
        """Recompute and upsert only the Gold keys ``hours``, from the Silver dates around them."""
        nearby = sorted({d + delta for d in dates_of(hours) for delta in _DAY_SPAN})
        fresh = hourly_rollup(silver.read_dates(nearby), as_of, zone)
        return self.upsert(fresh.join(hours.select(*GOLD_KEY), GOLD_KEY, "left_semi"))
