"""Gold in serving form, the serving change set and the upsert it drives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.compare import null_safe_same
from nimbus.functions.timeutil import wall_clock, wall_clock_text
from nimbus.schemas import DEFAULT_ZONE, GOLD_COLUMNS, GOLD_KEY, GOLD_METRICS

_VALUE_COLUMNS = [c for c in GOLD_COLUMNS if c != "hour"]


def serving_form(gold: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Gold with ``hour`` as the zone-less wall-clock hour of ``zone``."""
    return gold.select(wall_clock(F.col("hour"), zone).alias("hour"), *_VALUE_COLUMNS)


def staging_rows(gold: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Gold shaped for the staging table: the hour as local wall-clock text
    ``yyyy-MM-dd HH:mm:ss``, so no JDBC driver can shift it."""
    return gold.select(wall_clock_text(F.col("hour"), zone).alias("hour"), *_VALUE_COLUMNS)


def _same_metrics(a: str, b: str):
    cond = F.lit(True)
    for m in GOLD_METRICS:
        cond = cond & null_safe_same(F.col(f"{a}.{m}"), F.col(f"{b}.{m}"))
    return cond


def serving_change_set(served_gold: DataFrame, serving: DataFrame) -> DataFrame:
    """Serving-form Gold rows the upsert must write: keys the serving table
    lacks, or whose metrics differ there null-safely. Its size is the upsert's
    affected-row count. ``updated_at`` is not compared."""
    g, s = served_gold.alias("g"), serving.alias("s")
    cond = [F.col(f"g.{k}") == F.col(f"s.{k}") for k in GOLD_KEY] + [_same_metrics("g", "s")]
    return g.join(s, cond, "left_anti")


def serving_upsert(served_gold: DataFrame, serving: DataFrame) -> DataFrame:
    """The serving table after the upsert, with a flag for written rows.

    One full outer join on the key: a Gold row wins where the key is new or a
    metric differs; every other serving row stays, nothing is deleted.
    """
    g = served_gold.withColumn("_g", F.lit(True)).alias("g")
    s = serving.withColumn("_s", F.lit(True)).alias("s")
    j = g.join(s, [F.col(f"g.{k}") == F.col(f"s.{k}") for k in GOLD_KEY], "full_outer")
    written = F.col("g._g").isNotNull() & (F.col("s._s").isNull() | ~_same_metrics("g", "s"))
    return j.select(*[F.when(written, F.col(f"g.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                      for c in GOLD_COLUMNS], written.alias("written"))


def serving_only_rows(serving: DataFrame, served_gold: DataFrame) -> DataFrame:
    """Serving rows with no Gold counterpart; the export never deletes them."""
    return serving.join(served_gold.select(*GOLD_KEY), GOLD_KEY, "left_anti")


# DuckDB statements stating the serving-side results over gold_hourly and
# serving_hourly, hours read on the Africa/Tunis wall clock.
_SERVED_GOLD_SQL = "SELECT timezone('Africa/Tunis', hour) AS hour, * EXCLUDE (hour) FROM gold_hourly"
_SAME_SQL = " AND ".join(f"g.{m} IS NOT DISTINCT FROM s.{m}" for m in GOLD_METRICS)

STAGING_ROWS_SQL = (
    "SELECT strftime(timezone('Africa/Tunis', hour), '%Y-%m-%d %H:%M:%S') AS hour, * EXCLUDE (hour) "
    "FROM gold_hourly")

SERVING_CHANGE_SET_SQL = (
    f"SELECT g.* FROM ({_SERVED_GOLD_SQL}) g WHERE NOT EXISTS (SELECT 1 FROM serving_hourly s "
    f"WHERE s.hour = g.hour AND s.latitude = g.latitude AND s.longitude = g.longitude AND {_SAME_SQL})")

SERVING_ONLY_ROWS_SQL = (
    f"SELECT s.* FROM serving_hourly s WHERE NOT EXISTS (SELECT 1 FROM ({_SERVED_GOLD_SQL}) g "
    "WHERE s.hour = g.hour AND s.latitude = g.latitude AND s.longitude = g.longitude)")

SERVING_EXPORT_SQL = (
    f"SELECT * FROM ({SERVING_CHANGE_SET_SQL}) UNION ALL "
    f"SELECT s.* FROM serving_hourly s WHERE NOT EXISTS (SELECT 1 FROM ({SERVING_CHANGE_SET_SQL}) c "
    "WHERE s.hour = c.hour AND s.latitude = c.latitude AND s.longitude = c.longitude)")

SERVING_BOOTSTRAP_SQL = _SERVED_GOLD_SQL
