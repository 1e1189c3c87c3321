"""Parse Bronze text into typed Silver columns and apply the validity rules.

Every rule looks at one row alone, so the cleaning step is stateless and the
same code serves batch jobs and stream micro-batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.json_doc import json_string, number_not_text, parse_payload
from nimbus.functions.timeutil import parse_local_time
from nimbus.schemas import DEFAULT_ZONE, LINEAGE, SILVER_COLUMNS

PAYLOAD_FIELDS = [
    "latitude", "longitude", "timezone", "elevation", "weather_time",
    "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code",
]
REQUIRED = ["latitude", "longitude", "timezone", "elevation", "weather_time", "temperature_2m"]
HUMIDITY_RANGE = (0, 100)
WIND_MIN = 0


def flatten_payload(bronze: DataFrame, carry: list, zone: str = DEFAULT_ZONE,
                    strict_time: bool = False) -> DataFrame:
    """The nine payload fields of ``raw_json`` next to the ``carry`` columns.

    The document is parsed once: the struct comes out of a generator
    (``inline`` over a one-element array), which Catalyst does not copy into
    every later reference, so downstream filters do not parse the JSON again.
    A syntactically broken document nulls all nine fields.
    """
    raw = F.col("raw_json")
    text = [] if "raw_json" in carry else [raw]
    parsed = bronze.select(*carry, *text, F.inline(F.array(F.struct(parse_payload(raw).alias("doc")))))
    doc, cur = F.col("doc"), F.col("doc.current")
    number = lambda parent, path: number_not_text(parent.getField(path.split(".")[-1]), raw, path).alias(path.split(".")[-1])
    return parsed.select(
        *carry,
        number(doc, "latitude"),
        number(doc, "longitude"),
        json_string(doc.getField("timezone")).alias("timezone"),
        number(doc, "elevation"),
        parse_local_time(cur.getField("time"), zone, strict_time).alias("weather_time"),
        number(cur, "current.temperature_2m"),
        cur.getField("relative_humidity_2m").alias("relative_humidity_2m"),
        number(cur, "current.wind_speed_10m"),
        cur.getField("weather_code").alias("weather_code"),
    )


def parse_flatten(bronze: DataFrame, zone: str = DEFAULT_ZONE, strict_time: bool = False) -> DataFrame:
    """The thirteen Silver columns of each Bronze row; nulls are kept.

    With ``strict_time`` a time that is present but unreadable raises instead
    of becoming null.
    """
    return flatten_payload(bronze, LINEAGE, zone, strict_time).select(*SILVER_COLUMNS)


def required_present() -> Column:
    """Coordinates, zone, elevation, time and temperature are all present."""
    cond = F.col(REQUIRED[0]).isNotNull()
    for name in REQUIRED[1:]:
        cond = cond & F.col(name).isNotNull()
    return cond


def humidity_in_range() -> Column:
    """Relative humidity in the closed range 0..100; null fails."""
    return F.col("relative_humidity_2m").between(*HUMIDITY_RANGE)


def wind_non_negative() -> Column:
    """Wind speed at least zero; null fails and NaN (above every number) passes."""
    return F.col("wind_speed_10m") >= WIND_MIN


def is_valid() -> Column:
    """All three Silver rules; a null outcome counts as a failure."""
    return F.coalesce(required_present() & humidity_in_range() & wind_non_negative(), F.lit(False))


def filter_required(parsed: DataFrame) -> DataFrame:
    return parsed.where(required_present())


def filter_humidity_range(parsed: DataFrame) -> DataFrame:
    return parsed.where(humidity_in_range())


def filter_wind_lower_bound(parsed: DataFrame) -> DataFrame:
    return parsed.where(wind_non_negative())


def clean_observations(bronze: DataFrame, zone: str = DEFAULT_ZONE, strict_time: bool = False) -> DataFrame:
    """Parse, then keep the rows passing every rule. Nothing is deduplicated."""
    return parse_flatten(bronze, zone, strict_time).where(is_valid())


def failed_rules() -> Column:
    """The names of the rules a parsed row fails, in a fixed order."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]
    checks.append(F.when(~F.coalesce(humidity_in_range(), F.lit(False)), F.lit("relative_humidity_2m")))
    checks.append(F.when(~F.coalesce(wind_non_negative(), F.lit(False)), F.lit("wind_speed_10m")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def rejected_observations(bronze: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Bronze rows the cleaning rules drop, each with the rules it fails.

    Every Bronze row lands either in :func:`clean_observations` or here.
    """
    flat = flatten_payload(bronze, LINEAGE + ["raw_json"], zone)
    return (flat.select(*LINEAGE, "raw_json", failed_rules().alias("reasons"))
            .where(F.size("reasons") > 0))


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected records per failed rule and UTC log date, to watch feed
    quality over time. A record failing several rules counts once per rule."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("kafka_timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (rejected.select(day.alias("log_date"), F.explode("reasons").alias("rule"))
            .groupBy("log_date", "rule").agg(F.count(F.lit(1)).alias("records")))
