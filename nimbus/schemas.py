"""Column names, keys and schemas of the four layers.

Bronze keeps every topic record as text, Silver holds one row per observation
key, Gold one row per (hour, location) and the serving table mirrors Gold with
a wall-clock hour.
"""

from pyspark.sql import types as T

# Zone in which observation times are read and hours are cut.
DEFAULT_ZONE = "Africa/Tunis"

# Topic the publisher writes to and Bronze reads from.
TOPIC = "weather"

# Raw topic record as Kafka delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

BRONZE_COLUMNS = ["kafka_key", "raw_json", "topic", "partition", "offset", "kafka_timestamp"]

BRONZE_SCHEMA = T.StructType([
    T.StructField("kafka_key", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

# The document fields Silver keeps, typed as the payload declares them. The time
# zone keeps its JSON type, as Spark would turn any value into text.
CORRUPT_RECORD = "_corrupt_record"
PAYLOAD_TYPE = (
    "STRUCT<latitude: DOUBLE, longitude: DOUBLE, timezone: VARIANT, elevation: DOUBLE, "
    "current: STRUCT<time: STRING, temperature_2m: DOUBLE, "
    "relative_humidity_2m: INT, wind_speed_10m: DOUBLE, weather_code: INT>>"
)

# Keys the publisher requires inside the document's `current` object.
REQUIRED_CURRENT_KEYS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code"]

SILVER_KEY = ["latitude", "longitude", "weather_time"]
# Version order of one observation: later log time wins, then higher offset,
# then higher partition.
VERSION = ["kafka_timestamp", "offset", "partition"]
LINEAGE = ["topic", "partition", "offset", "kafka_timestamp"]

SILVER_COLUMNS = [
    "latitude", "longitude", "timezone", "elevation", "weather_time",
    "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code",
    "topic", "partition", "offset", "kafka_timestamp",
]

SILVER_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("weather_time", T.TimestampType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("relative_humidity_2m", T.IntegerType()),
    T.StructField("wind_speed_10m", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

GOLD_KEY = ["hour", "latitude", "longitude"]
# The seven compared metrics; updated_at is a stamp and never compared.
GOLD_METRICS = [
    "avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
    "avg_wind_speed", "max_wind_speed", "observation_count",
]
GOLD_COLUMNS = GOLD_KEY + GOLD_METRICS + ["updated_at"]

GOLD_SCHEMA = T.StructType(
    [T.StructField("hour", T.TimestampType()),
     T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType())]
    + [T.StructField(m, T.DoubleType()) for m in GOLD_METRICS[:-1]]
    + [T.StructField("observation_count", T.LongType()),
       T.StructField("updated_at", T.TimestampType())]
)

# Serving rows carry the hour as a zone-less wall-clock time.
SERVING_SCHEMA = T.StructType(
    [T.StructField("hour", T.TimestampNTZType())] + GOLD_SCHEMA.fields[1:]
)

# Columns the serving table declares NOT NULL.
SERVING_NOT_NULL = ["hour", "latitude", "longitude", "observation_count", "updated_at"]

# Partition column of the Silver and Gold tables: the UTC date of the key's
# time, so a row never changes partition when it is replaced.
DATE_PARTITION = "part_date"
