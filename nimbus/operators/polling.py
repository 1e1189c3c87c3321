"""Polls with retries, worked out from a log of answers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.timeutil import utc_date

# A location is asked again this often after a failed or unusable answer, after so many seconds.
RETRIES, DELAY = 2, 30.0

_ORDER = ["requested_at", "response_id"]


def _so_far(polls: DataFrame, name: str, value: Column, total: Callable, join: Callable) -> DataFrame:
    """Add ``total`` of ``value`` over the location's polls before each one.

    Totals are carried from day to day, so a busy location is one small task a
    day and not one large task.
    """
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumn("_value", value)
    days = polls.groupBy("location_id", "day").agg(total("_value").alias("_day")).select(
        "location_id", "day", total("_day").over(earlier("location_id").orderBy("day")).alias("_before"))
    today = total("_value").over(earlier("location_id", "day").orderBy(*_ORDER))
    none = F.lit(0)
    return (polls.withColumn("_today", today).join(days, ["location_id", "day"])
            .withColumn(name, join(F.coalesce("_before", none), F.coalesce("_today", none))).drop("_value", "_today", "_before"))


def polling_rounds(decided: DataFrame, retries: int = RETRIES) -> DataFrame:
    """Deal a log of decided answers out to polling rounds.

    A round asks a location once, and again after every unusable answer, up to
    ``retries`` times; the next round takes the location's next answer, in
    order of request. Returns one row per location and round with the answers
    it used (``attempts``) and the last of them. ``reason`` is null if that one
    is usable. ``decided`` is read several times, so it should be stored.
    """
    add = lambda a, b: a + b
    polls = decided.select("location_id", "response_id", "requested_at", F.col("reason").isNull().alias("good"),
                           utc_date(F.col("requested_at")).alias("day"))
    polls = _so_far(polls, "failed", (~F.col("good")).cast("bigint"), F.sum, add)
    polls = _so_far(polls, "settled", F.when(F.col("good"), F.col("failed")), F.max, F.greatest)
    first = F.pmod(F.col("failed") - F.col("settled"), F.lit(retries + 1)) == 0
    polls = _so_far(polls.withColumn("first", first.cast("bigint")), "before", F.col("first"), F.sum, add)
    rounds = (polls.groupBy("location_id", (F.col("before") + F.col("first")).alias("round"))
              .agg(F.count(F.lit(1)).cast("int").alias("attempts"), F.max_by("response_id", F.struct(*_ORDER)).alias("response_id")))
    return rounds.join(decided.select("response_id", "body", "reason"), "response_id").select(
        "location_id", "round", "attempts", "response_id", "body", "reason")
