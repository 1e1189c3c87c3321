"""Layer tables: snapshot scan, create on first write, and upserts that write
only what changed.

Silver and Gold are partitioned by the UTC date of their key time. The key
fixes the date, so a row never moves partition. On Delta an upsert is one
``MERGE``. On plain Parquet it finds the rows that change the table, merges the
dates they lie on and swaps those dates in. That serves one writer.

A swap replaces files one after another, so the merged dates are first written
to a folder inside the table that ordinary readers pass over, and marked when
they are complete. From that moment on they count: :func:`read_table` takes the
marked dates from there, and the next write repeats the swap before anything
else. Wherever a process dies, the table reads as wholly before or wholly after
the write, and no stored row is lost.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nimbus.schemas import DATE_PARTITION
from nimbus.sources.workspace import delete_own_path, entry_names, new_run_dir, path_has_data, write_marker

DELTA = "delta"
CODEC = "zstd"  # smaller files than the default
ALL_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "100"
# Merged dates that wait for their swap, and the marks on such a folder: its rows
# are complete, a date of the table has none left, the swap was repeated.
PENDING, COMPLETE, EMPTIED, REPEATED = "_pending", "_complete", "_emptied-", "_repeated"
# The mark that names the stream batch which such a folder holds in full.
BATCH = "_batch-"


@dataclass(frozen=True)
class UpsertRule:
    """How a source changes a table.

    ``changes(target, source)`` gives at least the keys of the source rows that
    change the table, ``merge`` the table after the source, and ``replaces`` says in SQL when a source row ``s``
    takes the place of a stored row ``t`` with the same ``key``.
    ``partition_of`` gives the date on which a table's rows lie.
    """

    key: list
    columns: list
    changes: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    replaces: str
    partition_of: Callable[[DataFrame], Column]


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table.

    A folder that does not exist or is empty is no table; otherwise the
    schema is read, which for Parquet means one footer.
    """
    if not path_has_data(spark, path):
        return False
    if fmt != DELTA and _waiting(spark, path):
        return True
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Snapshot of a table; a table that does not exist yet reads as empty."""
    return stored_rows(spark, path, fmt) if table_exists(spark, path, fmt) else spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, partition_col: str = None, fmt: str = "parquet") -> None:
    """Create (or replace) a table from ``df``.

    A partitioned write is rebalanced on the partition column first: adaptive
    execution then gives each date few tasks and splits a large date into
    chunks of the advisory size, so every partition gets a few right-sized
    files instead of one per task and date.
    """
    if partition_col:
        df.hint("rebalance", partition_col).write.format(fmt).mode("overwrite").option("compression", CODEC).partitionBy(partition_col).save(path)
    else:
        df.write.format(fmt).mode("overwrite").option("compression", CODEC).save(path)


def write_dates_side_by_side(spark: SparkSession) -> None:
    """Let a task of a partitioned write keep the files of many dates open.

    Otherwise Spark sorts all rows of the task by date in memory first, which
    for raw documents takes many times the size of the files read. A session
    that has its own number of open files keeps it.
    """
    if spark.conf.get(OPEN_FILES_CONF, "0") == "0":
        spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)


@contextmanager
def joined_where_it_lies(spark: SparkSession) -> Iterator[None]:
    """Let joins written meanwhile use rows as they are dealt out already, if only
    by some of the join's columns. Otherwise Spark shuffles such rows again."""
    before = spark.conf.get(ALL_KEYS_CONF)
    spark.conf.set(ALL_KEYS_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(ALL_KEYS_CONF, before)


def table_bytes(spark: SparkSession, *paths: str) -> int:
    """Size of the files of Parquet tables, from their listing alone."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(list(paths))
    return files.agg(F.sum("length")).first()[0] or 0


def _dates(rows: DataFrame) -> list:
    """Distinct partition values: at most one per calendar day."""
    return [r[0] for r in rows.select(DATE_PARTITION).distinct().collect()]


def _waiting(spark: SparkSession, path: str) -> str | None:
    """The complete merge whose swap did not end, if a crash left one."""
    for name in entry_names(spark, f"{path}/{PENDING}"):
        marks = entry_names(spark, f"{path}/{PENDING}/{name}")
        if COMPLETE in marks and REPEATED not in marks:
            return f"{path}/{PENDING}/{name}"
    return None


def _emptied(spark: SparkSession, merged: str) -> list[str]:
    """The dates of which a merge leaves no row."""
    return [name.removeprefix(EMPTIED) for name in entry_names(spark, merged) if name.startswith(EMPTIED)]


def _merged_rows(spark: SparkSession, path: str, merged: str) -> DataFrame:
    # Without any row there is no file to tell the columns.
    reader = spark.read.schema(spark.read.parquet(path).schema) if _emptied(spark, merged) else spark.read
    return reader.parquet(merged)


def stored_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rows of an existing table, dates that wait for their swap included."""
    merged = _waiting(spark, path) if fmt != DELTA else None
    if not merged:
        return spark.read.format(fmt).load(path)
    # Dates show in the names of partition folders and of the marks on emptied dates.
    days = [name.split("=")[1] for name in entry_names(spark, merged) if "=" in name] + _emptied(spark, merged)
    fresh = _merged_rows(spark, path, merged)
    try:
        old = spark.read.parquet(path)
    except AnalysisException:  # the table's first write was cut off
        return fresh
    return old.where(~F.col(DATE_PARTITION).isin([F.lit(day).cast("date") for day in days])).unionByName(fresh)


class SwapInterrupted(RuntimeError):
    """A drill ended a swap half-way."""


_to_interrupt: set[str] = set()


@contextmanager
def interrupted_swap(path: str) -> Iterator[None]:
    """Let the next swap into the table at ``path`` end half-way, as if its
    process had died there: of every date it replaces, only half the rows are
    written. For drills that prove recovery on a cluster's own storage."""
    _to_interrupt.add(path)
    try:
        yield
    finally:
        _to_interrupt.discard(path)


def _swap(spark: SparkSession, path: str, merged: str) -> None:
    """Put merged dates in place of the table's. Doing it again changes nothing."""
    rows = _merged_rows(spark, path, merged)
    stop = path in _to_interrupt
    if stop:
        _to_interrupt.discard(path)
        rows = rows.where(F.pmod(F.xxhash64(*[c for c in rows.columns if c != DATE_PARTITION]), F.lit(2)) == 0)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC).partitionBy(DATE_PARTITION).parquet(path)
    if stop:
        raise SwapInterrupted(path)
    for day in _emptied(spark, merged):
        rows.drop(DATE_PARTITION).limit(0).write.mode("overwrite").parquet(f"{path}/{DATE_PARTITION}={day}")


def replace_dates(spark: SparkSession, path: str, rows: DataFrame, emptied: Iterable = (), batch: str = None) -> None:
    """Replace every date that ``rows`` hold, and the ``emptied`` ones, by these rows."""
    merged = f"{path}/{PENDING}/{uuid.uuid4().hex}"
    if batch:
        write_marker(spark, f"{merged}/{BATCH}{batch}")
    for day in emptied:
        write_marker(spark, f"{merged}/{EMPTIED}{day}")
    rows.hint("rebalance", DATE_PARTITION).write.mode("append").option("compression", CODEC).partitionBy(DATE_PARTITION).parquet(merged)
    write_marker(spark, f"{merged}/{COMPLETE}")
    _swap(spark, path, merged)
    delete_own_path(spark, merged)


def finish_swap(spark: SparkSession, path: str) -> str | None:
    """Repeat the swap that a crash cut off, if there is one; returns the name
    of the stream batch that it completes, if it has one."""
    if not (merged := _waiting(spark, path)):
        return None
    _swap(spark, path, merged)
    write_marker(spark, f"{merged}/{REPEATED}")
    return next((name.removeprefix(BATCH) for name in entry_names(spark, merged) if name.startswith(BATCH)), None)


def _merge_into(spark: SparkSession, path: str, source: DataFrame, rule: UpsertRule) -> None:
    same = " AND ".join(f"t.{k} = s.{k}" for k in rule.key)
    spark.sql(f"MERGE INTO delta.`{path}` t USING {{source}} s ON {same} "
              f"WHEN MATCHED AND ({rule.replaces}) THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *", source=source)


def write_changes(spark: SparkSession, path: str, changes: DataFrame, rule: UpsertRule,
                  fmt: str = "parquet", exists: bool = None, batch: str = None) -> bool:
    """Merge rows into the table at ``path``, creating it if need be; returns
    whether there were any. ``changes`` are read several times, so they should
    be stored; they carry the partition column, and all their dates are rewritten."""
    dates = _dates(changes)
    if not dates:
        return False
    if not (table_exists(spark, path, fmt) if exists is None else exists):
        if fmt == DELTA:
            write_table(changes, path, DATE_PARTITION, fmt)
        else:
            replace_dates(spark, path, changes, batch=batch)
    elif fmt == DELTA:
        _merge_into(spark, path, changes, rule)
    else:
        finish_swap(spark, path)
        stored = spark.read.parquet(path).where(F.col(DATE_PARTITION).isin(dates))
        merged = rule.merge(stored.select(*rule.columns), changes.select(*rule.columns))
        replace_dates(spark, path, merged.withColumn(DATE_PARTITION, rule.partition_of(merged)), batch=batch)
    return True


def upsert_partitioned(spark: SparkSession, path: str, source: DataFrame, rule: UpsertRule,
                       fmt: str = "parquet", exists: bool = None, before_write: Callable[[DataFrame], None] = None,
                       batch: str = None) -> bool:
    """Upsert ``source`` into the table at ``path``; returns whether it wrote.

    An empty source writes nothing and creates nothing; otherwise the table is
    created on first write. A source that changes no row replaces no file.
    ``before_write`` is given the keys that change in the table, right before they
    do. ``exists`` skips the existence check when the caller knows. ``batch`` names
    the source, for :func:`finish_swap` to tell after a crash.
    """
    run = new_run_dir(spark, "upsert")
    if fmt != DELTA:
        finish_swap(spark, path)

    def kept(rows: DataFrame, columns: list, name: str) -> DataFrame:
        rows = rows.select(*columns)
        rows.withColumn(DATE_PARTITION, rule.partition_of(rows)).write.option("compression", CODEC).parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    try:
        changes = changed = kept(source, rule.columns, "incoming")
        dates = _dates(changes)
        if not dates:
            return False
        exists = table_exists(spark, path, fmt) if exists is None else exists
        if exists and (fmt != DELTA or before_write):
            stored = spark.read.format(fmt).load(path).where(F.col(DATE_PARTITION).isin(dates)).select(*rule.columns)
            # Keys are enough to tell the dates; the merge judges every row anyway.
            changed = kept(rule.changes(stored, changes.select(*rule.columns)), rule.key, "changed")
            changes = changes.where(F.col(DATE_PARTITION).isin(_dates(changed)))
        if before_write:
            before_write(changed)
        return write_changes(spark, path, changes, rule, fmt, exists, batch)
    finally:
        delete_own_path(spark, run)


def upsert_whole(spark: SparkSession, path: str, source: DataFrame, rule: UpsertRule) -> bool:
    """Upsert a ``source`` that spans an existing Parquet table; returns whether it wrote.

    As :func:`upsert_partitioned`, but with all dates to compare the source is
    joined as it comes and only its changes are stored. ``rule.changes`` must give whole rows.
    """
    run = new_run_dir(spark, "upsert")
    finish_swap(spark, path)
    try:
        changes = rule.changes(spark.read.parquet(path).select(*rule.columns), source).select(*rule.columns)
        changes = changes.dropDuplicates(rule.key)  # a key that is stored twice is found twice
        changes = changes.withColumn(DATE_PARTITION, rule.partition_of(changes)).where(F.col(DATE_PARTITION).isNotNull())
        with joined_where_it_lies(spark):
            changes.write.option("compression", CODEC).parquet(run)
        return write_changes(spark, path, spark.read.parquet(run), rule, exists=True)
    finally:
        delete_own_path(spark, run)


class LayerTable:
    """A table with one row per key, partitioned by the UTC date of the key's time.

    An instance is its table's single writer: once it has seen or created the
    table it does not check again.
    """

    rule: UpsertRule
    schema = None

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark, self.path, self.fmt = spark, path, fmt
        self._exists = False

    def exists(self) -> bool:
        self._exists = self._exists or table_exists(self.spark, self.path, self.fmt)
        return self._exists

    def read(self) -> DataFrame:
        """Current rows; a table not created yet reads as empty."""
        return read_table(self.spark, self.path, self.schema, self.fmt).select(*self.rule.columns)

    def read_dates(self, dates: list) -> DataFrame:
        """Rows of the given partition dates only (pruned at the scan)."""
        if not self.exists():
            return self.read()
        return stored_rows(self.spark, self.path, self.fmt).where(F.col(DATE_PARTITION).isin(dates)).select(*self.rule.columns)

    def create_from(self, rows: DataFrame) -> None:
        """Write rows as the table's whole content."""
        write_table(self.dated(rows), self.path, DATE_PARTITION, self.fmt)
        self._exists = True

    def settle(self) -> str | None:
        """Repeat a swap that a crash cut off; upserts do so by themselves.
        Returns the name of the stream batch that is complete with it."""
        return finish_swap(self.spark, self.path) if self.fmt != DELTA else None

    def replace_dates(self, rows: DataFrame, emptied: list) -> None:
        """Put ``rows`` in place of all rows on their dates, and none on the
        ``emptied`` ones. The table must be settled before ``rows`` are read from it."""
        replace_dates(self.spark, self.path, self.dated(rows), emptied)

    def dated(self, rows: DataFrame) -> DataFrame:
        """Rows as the table stores them, with their date."""
        rows = rows.select(*self.rule.columns)
        return rows.withColumn(DATE_PARTITION, self.rule.partition_of(rows))

    def write_changes(self, changes: DataFrame) -> bool:
        """Merge stored, dated rows that all change the table."""
        written = write_changes(self.spark, self.path, changes, self.rule, self.fmt, True if self._exists else None)
        self._exists = self._exists or written
        return written

    def _upsert(self, rows: DataFrame, before_write: Callable[[DataFrame], None] = None, batch: str = None) -> bool:
        written = upsert_partitioned(self.spark, self.path, rows, self.rule, self.fmt, True if self._exists else None, before_write, batch)
        self._exists = self._exists or written
        return written
