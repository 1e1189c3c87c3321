"""Topic records to the Bronze row shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_envelope(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, log position kept, log time renamed.

    No parsing, filtering or deduplication: every record stays, junk and exact
    repeats included. A null key or value stays null.
    """
    return records.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_json"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


# DuckDB statement stating the Bronze rows of the ``weather_feed`` table.
DECODE_ENVELOPE_SQL = """
SELECT decode(key) AS kafka_key, decode(value) AS raw_json, topic, "partition", "offset",
       "timestamp" AS kafka_timestamp
FROM weather_feed
"""
