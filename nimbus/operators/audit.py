"""Audits and previews of the layers. They report and never fail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.timeutil import hour_in_zone, wall_clock
from nimbus.schemas import (
    DEFAULT_ZONE,
    GOLD_COLUMNS,
    GOLD_KEY,
    SERVING_NOT_NULL,
    SILVER_COLUMNS,
    SILVER_KEY,
)

PREVIEW_ROWS = 20
SILVER_PREVIEW_ORDER = ["weather_time", "latitude", "longitude", "kafka_timestamp", "offset", "partition"]
GOLD_PREVIEW_ORDER = GOLD_KEY


def _row_count(df: DataFrame, label_col: str, label: str, count_col: str) -> DataFrame:
    """One row (label, count); a global aggregate, so an empty input gives 0."""
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(label).alias(label_col), F.col(count_col))


def layer_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in the raw layer and in Silver, side by side."""
    return (_row_count(bronze, "layer", "bronze", "row_count")
            .unionByName(_row_count(silver, "layer", "silver", "row_count")))


def duplicate_keys(silver: DataFrame) -> DataFrame:
    """Silver keys held by more than one row, with how many rows hold them."""
    return (silver.groupBy(*SILVER_KEY).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def silver_audit(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows, Silver rows and the number of duplicated Silver keys."""
    dup = duplicate_keys(silver)
    return (_row_count(bronze, "metric", "bronze_rows", "amount")
            .unionByName(_row_count(silver, "metric", "silver_rows", "amount"))
            .unionByName(_row_count(dup, "metric", "duplicate_keys", "amount")))


def _preview(df: DataFrame, order: list, columns: list) -> DataFrame:
    """The first rows in ``order`` with their rank as ``seq``.

    The sort with limit runs as a per-partition top-k, so only
    ``PREVIEW_ROWS`` rows per partition reach the final single-task merge.
    """
    top = df.orderBy(*order).limit(PREVIEW_ROWS)
    seq = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(seq.alias("seq"), *columns)


def silver_preview(silver: DataFrame) -> DataFrame:
    """The twenty earliest Silver rows by observation time."""
    return _preview(silver, SILVER_PREVIEW_ORDER, SILVER_COLUMNS)


def gold_preview(gold: DataFrame) -> DataFrame:
    """The twenty earliest Gold rows by hour."""
    return _preview(gold, GOLD_PREVIEW_ORDER, GOLD_COLUMNS)


def stale_gold_rows(gold: DataFrame, silver: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Gold rows whose (hour, location) no Silver row supports any more.

    Silver is reduced to its distinct hour keys first (combined map-side), and
    the anti join reuses that aggregation's partitioning.
    """
    supported = silver.select(hour_in_zone(F.col("weather_time"), zone).alias("hour"),
                              "latitude", "longitude").distinct()
    return gold.join(supported, GOLD_KEY, "left_anti")


def serving_contract(gold: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Violations of the serving table's constraints, one row per rule.

    Five NOT NULL columns and the uniqueness of the wall-clock key, which
    breaks when clocks go back and two hours share one local text.
    """
    served = gold.select(wall_clock(F.col("hour"), zone).alias("hour"),
                         *[c for c in GOLD_COLUMNS if c != "hour"])
    nulls = served.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SERVING_NOT_NULL])
    null_rows = nulls.unpivot([], [f"null_{c}" for c in SERVING_NOT_NULL], "rule", "violations")
    dup = (served.groupBy(*GOLD_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
           .agg(F.count(F.lit(1)).alias("violations"))
           .select(F.lit("duplicate_key").alias("rule"), "violations"))
    return null_rows.unionByName(dup)


def approx_distinct_times(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per location, an estimate of its distinct observation times.

    HyperLogLog++ sketches merge map-side, so the cost is one small sketch per
    location and task whatever the number of repeats and versions.
    """
    return (clean.groupBy("latitude", "longitude")
            .agg(F.approx_count_distinct("weather_time", rsd).cast("double").alias("approx_times")))


# DuckDB statements stating what the audits return, over the layer tables.
LAYER_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM weather_feed
UNION ALL
SELECT 'silver' AS layer, count(*) AS row_count FROM observations
"""

DUPLICATE_KEYS_SQL = """
SELECT latitude, longitude, weather_time, count(*) AS row_count
FROM observations GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

SILVER_AUDIT_SQL = """
SELECT 'bronze_rows' AS metric, count(*) AS amount FROM weather_feed
UNION ALL SELECT 'silver_rows', count(*) FROM observations
UNION ALL SELECT 'duplicate_keys', count(*) FROM (
    SELECT 1 FROM observations GROUP BY latitude, longitude, weather_time HAVING count(*) > 1)
"""

SILVER_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY weather_time, latitude, longitude, kafka_timestamp, "offset", "partition")
            AS INTEGER) AS seq, *
FROM (SELECT * FROM observations
      ORDER BY weather_time, latitude, longitude, kafka_timestamp, "offset", "partition" LIMIT 20)
"""

GOLD_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hour, latitude, longitude) AS INTEGER) AS seq, *
FROM (SELECT * FROM gold_hourly ORDER BY hour, latitude, longitude LIMIT 20)
"""

STALE_GOLD_ROWS_SQL = """
SELECT g.* FROM gold_hourly g
WHERE NOT EXISTS (
    SELECT 1 FROM observations o
    WHERE timezone('Africa/Tunis', date_trunc('hour', timezone('Africa/Tunis', o.weather_time))) = g.hour
      AND o.latitude = g.latitude AND o.longitude = g.longitude)
"""

SERVING_CONTRACT_SQL = """
WITH served AS (SELECT timezone('Africa/Tunis', hour) AS hour, * EXCLUDE (hour) FROM gold_hourly)
SELECT 'null_hour' AS rule, count(*) FILTER (WHERE hour IS NULL) AS violations FROM served
UNION ALL SELECT 'null_latitude', count(*) FILTER (WHERE latitude IS NULL) FROM served
UNION ALL SELECT 'null_longitude', count(*) FILTER (WHERE longitude IS NULL) FROM served
UNION ALL SELECT 'null_observation_count', count(*) FILTER (WHERE observation_count IS NULL) FROM served
UNION ALL SELECT 'null_updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM served
UNION ALL SELECT 'duplicate_key', count(*) FROM (
    SELECT 1 FROM served GROUP BY hour, latitude, longitude HAVING count(*) > 1)
"""


# Lateness thresholds of the arrival report, in days after the observation.
LATE_DAYS = (1, 3, 7)


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Per location and UTC log date: valid messages, and how many arrived
    more than one, three and seven days after their observation time.

    Late messages are why a Silver micro-batch touches many date partitions;
    this report sizes that window. One map-side combined aggregation.
    """
    lag = F.unix_micros(F.col("kafka_timestamp")) - F.unix_micros(F.col("weather_time"))
    day = 86_400_000_000
    return (clean.groupBy("latitude", "longitude",
                          F.date_from_unix_date(F.floor(F.unix_micros("kafka_timestamp") / F.lit(day)).cast("int"))
                          .alias("log_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 *[F.count_if(lag > F.lit(d * day)).alias(f"later_than_{d}d") for d in LATE_DAYS]))

# DuckDB statement stating the late-arrival report over clean observations
# given as the ``clean_observations`` view.
LATE_ARRIVALS_SQL = """
SELECT latitude, longitude, CAST(timezone('UTC', kafka_timestamp) AS DATE) AS log_date,
       count(*) AS messages,
       count(*) FILTER (WHERE kafka_timestamp - weather_time > INTERVAL 1 DAY) AS later_than_1d,
       count(*) FILTER (WHERE kafka_timestamp - weather_time > INTERVAL 3 DAY) AS later_than_3d,
       count(*) FILTER (WHERE kafka_timestamp - weather_time > INTERVAL 7 DAY) AS later_than_7d
FROM clean_observations
GROUP BY 1, 2, 3
"""


def feed_freshness(silver: DataFrame, clean: DataFrame) -> DataFrame:
    """Per location: the newest observation time Silver holds, against the
    newest valid observation time and log time in the raw layer, to spot
    stalled polls or a Silver stream falling behind. Locations on one side
    only keep nulls on the other. Both sides are aggregated map-side before
    the join on the location."""
    held = silver.groupBy("latitude", "longitude").agg(F.max("weather_time").alias("silver_newest_time"))
    fed = clean.groupBy("latitude", "longitude").agg(F.max("weather_time").alias("feed_newest_time"),
                                                     F.max("kafka_timestamp").alias("feed_newest_log_time"))
    return (held.join(fed, ["latitude", "longitude"], "full_outer")
            .select("latitude", "longitude", "silver_newest_time", "feed_newest_time", "feed_newest_log_time"))
