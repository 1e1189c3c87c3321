"""Reports for those who run the polls and use the hourly statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.exact import exact_mean
from nimbus.functions.timeutil import wall_clock
from nimbus.operators.clean import flatten_payload
from nimbus.operators.latest import latest_per_key
from nimbus.operators.responses import accepted_documents, publish_decision
from nimbus.schemas import DEFAULT_ZONE

_HOUR = 3_600_000_000


def coverage_gaps(gold: DataFrame) -> DataFrame:
    """Runs of hours without a Gold row, per location, to plan a backfill.

    A location's record runs from its first hour to the latest hour of any
    location, so one that fell silent shows a gap up to the end.
    """
    held = gold.select("latitude", "longitude", F.unix_micros("hour").alias("at")).distinct()
    last = held.agg(F.max("at")).first()[0]
    following = F.lead("at", 1, (last or 0) + _HOUR).over(Window.partitionBy("latitude", "longitude").orderBy("at"))
    return (held.withColumn("next", following).where(F.col("next") - F.col("at") > _HOUR)
            .select("latitude", "longitude", F.timestamp_micros(F.col("at") + _HOUR).alias("gap_start"),
                    F.timestamp_micros(F.col("next") - _HOUR).alias("gap_end"),
                    F.expr(f"(next - at) div {_HOUR} - 1").alias("missing_hours")))


def temperature_anomalies(gold: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each hour's temperature against the mean of the same location and clock
    hour, this hour included, to spot unusual weather and bad sensors."""
    clock = F.pmod(F.expr(f"unix_micros(from_utc_timestamp(hour, '{zone}')) div {_HOUR}"), F.lit(24))
    same = Window.partitionBy("latitude", "longitude", clock)
    return (gold.select("hour", "latitude", "longitude", "avg_temperature",
                        F.avg("avg_temperature").over(same).alias("normal_temperature"),
                        F.count(F.lit(1)).over(same).alias("days"))
            .withColumn("anomaly", F.col("avg_temperature") - F.col("normal_temperature")))


def poll_outages(responses: DataFrame) -> DataFrame:
    """Unbroken runs of polls of one location that gave nothing to publish,
    with their length and the time of the poll that ended them.

    Polls are numbered by the good answers before them, so a run is one group.
    """
    polls = publish_decision(responses).select("location_id", "response_id", "requested_at", F.col("reason").isNull().alias("good"))
    in_order = Window.partitionBy("location_id").orderBy("requested_at", "response_id")
    runs = (polls.withColumn("run", F.count_if("good").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("location_id", "run").agg(
                F.min(F.when(~F.col("good"), F.struct("requested_at", "response_id"))).alias("first"),
                F.max(F.when(~F.col("good"), F.col("requested_at"))).alias("last_failed_at"),
                F.count_if(~F.col("good")).alias("failed_polls"),
                F.min(F.when(F.col("good"), F.col("requested_at"))).alias("good_at")))
    recovered = F.lead("good_at").over(Window.partitionBy("location_id").orderBy("run"))
    return (runs.withColumn("recovered_at", recovered).where("failed_polls > 0")
            .select("location_id", F.col("first.response_id").alias("first_response_id"),
                    F.col("first.requested_at").alias("started_at"), "last_failed_at", "failed_polls", "recovered_at"))


def location_points(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """The points ``(latitude, longitude)`` that the answers of each registered
    location carry, with its ``location_id``."""
    accepted = accepted_documents(publish_decision(responses)).select("location_id", F.col("value").alias("raw_json"))
    return (flatten_payload(accepted, ["location_id"]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
            .select("latitude", "longitude", "location_id").distinct()
            .join(locations.select("location_id"), "location_id", "left_semi"))


def duplicate_locations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Points that the answers of several registered locations carry, so that
    one observation is fed by several polls."""
    return (location_points(locations, responses).groupBy("latitude", "longitude")
            .agg(F.sort_array(F.collect_set("location_id")).alias("location_ids"))
            .where(F.size("location_ids") > 1))


def daily_report(silver: DataFrame, locations: DataFrame, responses: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The weather of each day on the calendar of ``zone``, by place name.

    A point that several registered locations resolve to gives a row for each;
    one without a location gives a row without a name. ``weather_code`` is the
    day's most frequent code, the largest of equals, and ``hours`` the number
    of clock hours with an observation. Only an observation's newest version
    counts. Days are summed up before names are joined.
    """
    days = (latest_per_key(silver).withColumn("local", wall_clock(F.col("weather_time"), zone))
            .groupBy(F.to_date("local").alias("day"), "latitude", "longitude")
            .agg(F.min("temperature_2m").alias("min_temperature"),
                 F.max("temperature_2m").alias("max_temperature"),
                 exact_mean(F.col("temperature_2m")).alias("avg_temperature"),
                 F.max("wind_speed_10m").alias("max_wind_speed"),
                 # Of equally frequent values the mode is the smallest.
                 (-F.mode(-F.col("weather_code").cast("bigint"), deterministic=True)).cast("int").alias("weather_code"),
                 F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(local))"))).alias("hours")))
    names = locations.select("location_id", "name").dropDuplicates(["location_id"])
    places = location_points(locations, responses).join(names, "location_id")
    return (days.join(places, ["latitude", "longitude"], "left")
            .select("day", "latitude", "longitude", "location_id", "name", "min_temperature", "max_temperature",
                    "avg_temperature", "max_wind_speed", "weather_code", "hours"))


# DuckDB statements stating the two reports over ``gold_hourly``.
COVERAGE_GAPS_SQL = """
WITH held AS (SELECT DISTINCT latitude, longitude, hour FROM gold_hourly),
     followed AS (SELECT *, coalesce(lead(hour) OVER (PARTITION BY latitude, longitude ORDER BY hour),
                                     (SELECT max(hour) FROM held) + INTERVAL 1 HOUR) AS next FROM held)
SELECT latitude, longitude, hour + INTERVAL 1 HOUR AS gap_start, next - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, next) - 1 AS missing_hours
FROM followed WHERE next > hour + INTERVAL 1 HOUR
"""

TEMPERATURE_ANOMALIES_SQL = """
SELECT hour, latitude, longitude, avg_temperature, avg(avg_temperature) OVER same AS normal_temperature,
       count(*) OVER same AS days, avg_temperature - avg(avg_temperature) OVER same AS anomaly
FROM gold_hourly
WINDOW same AS (PARTITION BY latitude, longitude, hour(timezone('Africa/Tunis', hour)))
"""
