"""Time expressions that name their zone explicitly.

None of them depends on ``spark.sql.session.timeZone``: wall-clock text is
read with an explicit zone id, and zone shifts go through
``from_utc_timestamp`` / ``to_utc_timestamp`` / ``convert_timezone``, which
take the zone as an argument.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Accepted observation-time layouts: ISO-8601 local minutes or seconds, and
# the same with a trailing +HH:MM / -HH:MM offset.
_LOCAL_PATTERNS = ["yyyy-MM-dd'T'HH:mm VV", "yyyy-MM-dd'T'HH:mm:ss VV"]
_OFFSET_PATTERNS = ["yyyy-MM-dd'T'HH:mmxxx", "yyyy-MM-dd'T'HH:mm:ssxxx"]


def parse_local_time(text: Column, zone: str, strict: bool = False) -> Column:
    """Read ``yyyy-MM-ddTHH:mm[:ss]`` as wall-clock time in ``zone``, or the
    same text with a trailing offset as that instant.

    Anything else (junk, impossible dates, other layouts) gives null; with
    ``strict`` it raises instead, so one bad message fails the batch.
    """
    with_zone = F.concat(text, F.lit(" " + zone))
    candidates = [F.try_to_timestamp(with_zone, F.lit(p)) for p in _LOCAL_PATTERNS]
    candidates += [F.try_to_timestamp(text, F.lit(p)) for p in _OFFSET_PATTERNS]
    parsed = F.coalesce(*candidates)
    if strict:
        return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("unparseable observation time: "), text)).cast("timestamp"))
    return parsed


def hour_in_zone(ts: Column, zone: str) -> Column:
    """The instant at which the hour holding ``ts`` starts, hours being cut on
    the wall clock of ``zone`` (so half-hour zones cut at :30 UTC).

    The time since the full local hour is taken off the instant itself, so the
    two hours that share a wall-clock hour when clocks go back stay apart.
    """
    local = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(local, F.lit(_HOUR_MICROS)))


def wall_clock(ts: Column, zone: str) -> Column:
    """The zone-less wall-clock time (TIMESTAMP_NTZ) of instant ``ts`` in ``zone``."""
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def wall_clock_text(ts: Column, zone: str) -> Column:
    """Wall-clock time of ``ts`` in ``zone`` as ``yyyy-MM-dd HH:mm:ss`` text.

    Whole seconds only; the hour values this is used for have no fraction.
    """
    return F.substring(wall_clock(ts, zone).cast("string"), 1, 19)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
