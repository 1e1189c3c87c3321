"""Upserts as joins: newer-wins for Silver, changed-only for Gold.

Neither upsert deletes: target rows whose key the source lacks stay. Both are
expressed as one full outer join on the key, so each side is shuffled once
and Spark can reuse that partitioning for any aggregation on the same key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.compare import changed_metric_names, metrics_differ, newer_version
from nimbus.functions.timeutil import hour_in_zone
from nimbus.schemas import (
    DEFAULT_ZONE,
    GOLD_COLUMNS,
    GOLD_KEY,
    GOLD_METRICS,
    SILVER_COLUMNS,
    SILVER_KEY,
    VERSION,
)

_T, _S = "_in_target", "_in_source"


def _sides(target: DataFrame, source: DataFrame, key: list):
    t = target.withColumn(_T, F.lit(True)).alias("t")
    s = source.withColumn(_S, F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in key]
    return t, s, cond


def _cols(side: str, names: list) -> dict:
    return {n: F.col(f"{side}.{n}") for n in names}


def _silver_joined(target: DataFrame, source: DataFrame, how: str) -> DataFrame:
    t, s, cond = _sides(target, source, SILVER_KEY)
    return t.join(s, cond, how)


def _with_stored(target: DataFrame, source: DataFrame) -> DataFrame:
    """Each source row beside the target rows of its key, if there are any.

    A merge join, as Spark would judge by the size of its files whether all of
    the target fits into every task's memory. Upserts leave tables in key order,
    which compress so well that millions of rows pass for a few megabytes.
    """
    t, s, cond = _sides(target, source, SILVER_KEY)
    return s.join(t.hint("merge"), cond, "left_outer")


def _source_is_newer():
    return F.coalesce(newer_version(_cols("s", VERSION), _cols("t", VERSION)), F.lit(False))


def merge_newer_wins(target: DataFrame, source: DataFrame) -> DataFrame:
    """Silver after upserting ``source`` (at most one row per key).

    Each target row is judged alone: replaced whole by the source row when the
    source version is strictly newer, kept otherwise. Source keys the target
    lacks are inserted. Upserting the same source twice changes nothing.
    """
    j = _silver_joined(target, source, "full_outer")
    take_source = F.col(f"t.{_T}").isNull() | (F.col(f"s.{_S}").isNotNull() & _source_is_newer())
    return j.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                      for c in SILVER_COLUMNS])


def insert_if_absent(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows whose key no target row holds: what an upsert inserts."""
    return source.join(target.select(*SILVER_KEY), SILVER_KEY, "left_anti").select(*SILVER_COLUMNS)


def merge_decisions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per source key: 'insert', 'replace' (newer than some stored row) or 'keep'.

    The aggregation after the join groups on the join key, so it reuses the
    join's partitioning and adds no shuffle.
    """
    per_key = _with_stored(target, source).groupBy(*[F.col(f"s.{k}").alias(k) for k in SILVER_KEY]).agg(
        F.count(F.col(f"t.{_T}")).alias("_held"),
        F.max(F.col(f"t.{_T}").isNotNull() & _source_is_newer()).alias("_newer"),
    )
    action = (F.when(F.col("_held") == 0, F.lit("insert"))
              .when(F.col("_newer"), F.lit("replace"))
              .otherwise(F.lit("keep")))
    return per_key.select(*SILVER_KEY, action.alias("action"))


def silver_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """The keys an upsert inserts or whose older version it replaces.

    A key that the target holds several times may come as often. Making them
    distinct would keep the keys of a whole input split in one task's memory.
    """
    changes = F.col(f"t.{_T}").isNull() | _source_is_newer()
    return _with_stored(target, source).where(changes).select(*[f"s.{k}" for k in SILVER_KEY])


def touched_hours(target: DataFrame, source: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct Gold keys (hour, latitude, longitude) of rows an upsert writes.

    A replaced row keeps its key, so the old and new row share one hour.
    """
    decided = merge_decisions(target, source).where(F.col("action") != "keep")
    return (decided.select(hour_in_zone(F.col("weather_time"), zone).alias("hour"),
                           "latitude", "longitude")
            .distinct())


def _gold_joined(target: DataFrame, source: DataFrame, how: str) -> DataFrame:
    t, s, cond = _sides(target, source, GOLD_KEY)
    return t.join(s, cond, how)


def _gold_change():
    """'insert', 'update', 'unchanged' or 'target_only' for a joined Gold key."""
    differ = metrics_differ(_cols("s", GOLD_METRICS), _cols("t", GOLD_METRICS), GOLD_METRICS)
    return (F.when(F.col(f"t.{_T}").isNull(), F.lit("insert"))
            .when(F.col(f"s.{_S}").isNull(), F.lit("target_only"))
            .when(differ, F.lit("update"))
            .otherwise(F.lit("unchanged")))


def merge_changed_only(target: DataFrame, source: DataFrame) -> DataFrame:
    """Gold after upserting a fresh rollup.

    A key in both is rewritten (stamp included) only when a metric differs
    null-safely; ``updated_at`` is never compared, so a rerun with a later
    stamp changes nothing. New keys are inserted; Gold-only keys stay.
    """
    return with_gold_change(target, source).drop("change")


def with_gold_change(target: DataFrame, source: DataFrame) -> DataFrame:
    """Gold after the upsert, each row with what it did there: 'insert',
    'update', 'unchanged', or 'target_only' where the source lacks the key."""
    j = _gold_joined(target, source, "full_outer").withColumn("change", _gold_change())
    take_source = F.col("change").isin("insert", "update")
    return j.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                      for c in GOLD_COLUMNS], "change")


def gold_merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """What the changed-only upsert does to every key of either side."""
    j = _gold_joined(target, source, "full_outer")
    keys = [F.coalesce(F.col(f"t.{k}"), F.col(f"s.{k}")).alias(k) for k in GOLD_KEY]
    return j.select(*keys, _gold_change().alias("action"))


def gold_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """The Gold rows an upsert inserts or rewrites, with 'insert' / 'update'."""
    return with_gold_change(target, source).where(F.col("change").isin("insert", "update"))


def metric_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """For keys on both sides whose metrics differ: the names that changed."""
    j = _gold_joined(target, source, "inner")
    changed = changed_metric_names(_cols("s", GOLD_METRICS), _cols("t", GOLD_METRICS), GOLD_METRICS)
    return (j.select(*[F.col(f"t.{k}").alias(k) for k in GOLD_KEY], changed.alias("changed"))
            .where(F.size("changed") > 0))


def _same_metrics_sql(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{m} IS NOT DISTINCT FROM {b}.{m}" for m in GOLD_METRICS)


def _gold_join_sql(kind: str) -> str:
    from nimbus.operators.rollup import HOURLY_ROLLUP_SQL
    on = " AND ".join(f"t.{k} = s.{k}" for k in GOLD_KEY)
    return f"WITH fresh AS ({HOURLY_ROLLUP_SQL}) SELECT {{cols}} FROM gold_hourly t {kind} JOIN fresh s ON {on}"


# DuckDB statements over gold_hourly and a fresh rollup of observations,
# used to check the changed-only upsert and its reports.
MERGE_CHANGED_ONLY_SQL = _gold_join_sql("FULL OUTER").format(cols=", ".join(
    f"CASE WHEN t.hour IS NULL OR (s.hour IS NOT NULL AND NOT ({_same_metrics_sql('t', 's')})) "
    f"THEN s.{c} ELSE t.{c} END AS {c}" for c in GOLD_COLUMNS))

GOLD_MERGE_ACTIONS_SQL = _gold_join_sql("FULL OUTER").format(cols=", ".join(
    [f"coalesce(t.{k}, s.{k}) AS {k}" for k in GOLD_KEY]
    + [f"CASE WHEN t.hour IS NULL THEN 'insert' WHEN s.hour IS NULL THEN 'target_only' "
       f"WHEN NOT ({_same_metrics_sql('t', 's')}) THEN 'update' ELSE 'unchanged' END AS action"]))

METRIC_CHANGES_SQL = (
    "SELECT * FROM (" + _gold_join_sql("INNER").format(cols=", ".join(
        [f"t.{k}" for k in GOLD_KEY]
        + ["list_filter([" + ", ".join(
            f"CASE WHEN t.{m} IS DISTINCT FROM s.{m} THEN '{m}' END" for m in GOLD_METRICS)
           + "], lambda x: x IS NOT NULL) AS changed"])) + ") WHERE len(changed) > 0")
