"""The values an observation had over time, corrections included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.schemas import SILVER_KEY, VERSION

VALUES = ["timezone", "elevation", "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code"]


def observation_history(clean: DataFrame) -> DataFrame:
    """One row for each longest period in which an observation's values stayed
    the same, so that a past report can be computed again after corrections.

    ``valid_from`` is the log time at which the values came into force and
    ``valid_to`` the one at which others replaced them, null for those that
    still hold. At each log time only the newest version counts. Repeats with
    equal values add no row; null equals null and NaN equals NaN.

    All steps look along one order of a key's versions, so Spark shuffles and
    sorts the rows once.
    """
    versions = Window.partitionBy(*SILVER_KEY).orderBy(*VERSION)
    newest = (clean.select(*SILVER_KEY, *VERSION, F.struct(*VALUES).alias("held"))
              .withColumn("next", F.lead("kafka_timestamp").over(versions))
              .where("next IS NULL OR next > kafka_timestamp"))
    changes = (newest.withColumn("before", F.lag("held").over(versions))
               .where(~F.col("held").eqNullSafe(F.col("before"))))
    return changes.select(*SILVER_KEY, "held.*", F.col("kafka_timestamp").alias("valid_from"),
                          F.lead("kafka_timestamp").over(versions).alias("valid_to"))
