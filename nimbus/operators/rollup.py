"""Hourly statistics per location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.exact import exact_mean
from nimbus.functions.timeutil import hour_in_zone
from nimbus.schemas import DEFAULT_ZONE, GOLD_COLUMNS, GOLD_KEY


def as_of_stamp(as_of=None) -> Column:
    """One stamp per query: the given instant, or the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def hourly_rollup(silver: DataFrame, as_of=None, zone: str = DEFAULT_ZONE, dealt_by: list = GOLD_KEY) -> DataFrame:
    """Seven metrics per (hour, latitude, longitude), stamped ``updated_at``.

    Hours are cut on the wall clock of ``zone``. Means are unweighted and
    unrounded, and no order of the rows changes a bit of them; NaN ranks above every number, so one NaN makes a mean and a
    maximum NaN while the minimum ignores it. Every Silver row counts. Hours
    without rows give no row. A location has a few readings an hour, and the
    partial sums of an exact mean are larger than those, so the readings
    themselves are shuffled, by the columns ``dealt_by`` of the Gold key.
    """
    hourly = (silver
              .select(hour_in_zone(F.col("weather_time"), zone).alias("hour"), "latitude", "longitude",
                      "temperature_2m", "relative_humidity_2m", "wind_speed_10m")
              .repartition(*dealt_by)
              .groupBy(*GOLD_KEY)
              .agg(exact_mean(F.col("temperature_2m")).alias("avg_temperature"),
                   F.min("temperature_2m").alias("min_temperature"),
                   F.max("temperature_2m").alias("max_temperature"),
                   exact_mean(F.col("relative_humidity_2m").cast("double")).alias("avg_humidity"),
                   exact_mean(F.col("wind_speed_10m")).alias("avg_wind_speed"),
                   F.max("wind_speed_10m").alias("max_wind_speed"),
                   F.count(F.lit(1)).alias("observation_count")))
    return hourly.withColumn("updated_at", as_of_stamp(as_of)).select(*GOLD_COLUMNS)


# DuckDB statement computing the same rollup over the ``observations`` table,
# stamped with the default run stamp; used to check :func:`hourly_rollup`.
HOURLY_ROLLUP_SQL = """
SELECT timezone('Africa/Tunis', date_trunc('hour', timezone('Africa/Tunis', weather_time))) AS hour,
       latitude, longitude,
       avg(temperature_2m) AS avg_temperature,
       min(temperature_2m) AS min_temperature,
       max(temperature_2m) AS max_temperature,
       avg(CAST(relative_humidity_2m AS DOUBLE)) AS avg_humidity,
       avg(wind_speed_10m) AS avg_wind_speed,
       max(wind_speed_10m) AS max_wind_speed,
       count(*) AS observation_count,
       TIMESTAMPTZ '2026-05-01 00:00:00+00' AS updated_at
FROM observations
GROUP BY 1, 2, 3
"""
