"""Newest version per observation key, and the versions it supersedes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.schemas import SILVER_COLUMNS, SILVER_KEY, VERSION

_RANK = "_version_rank"


def _version_window():
    return Window.partitionBy(*SILVER_KEY).orderBy(*[F.col(c).desc() for c in VERSION])


def latest_per_key(clean: DataFrame) -> DataFrame:
    """One row per (latitude, longitude, weather_time): the newest version.

    Version order is log time, then offset, then partition, larger newer;
    exact repeats collapse to one row. Spark plans ``row_number() == 1`` as a
    group limit applied before and after the shuffle, so only one row per key
    and map task crosses the network.
    """
    return (clean.withColumn(_RANK, F.row_number().over(_version_window()))
            .where(F.col(_RANK) == 1)
            .select(*SILVER_COLUMNS))


def superseded_versions(clean: DataFrame) -> DataFrame:
    """Every clean row except one copy of each key's winner.

    Together with :func:`latest_per_key` this gives back the input exactly.
    """
    return (clean.withColumn(_RANK, F.row_number().over(_version_window()))
            .where(F.col(_RANK) > 1)
            .select(*SILVER_COLUMNS))


def repeated_keys(clean: DataFrame) -> DataFrame:
    """Keys with two or more clean rows: row count and distinct versions.

    Counted in two hash aggregations (per key and version, then per key), both
    combined map-side, instead of a distinct-count expansion.
    """
    per_version = clean.groupBy(*SILVER_KEY, *VERSION).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(*SILVER_KEY)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("row_count") >= 2))
