"""Bronze rows built by the tests from invented observation documents."""

import datetime as dt
import json

from nimbus.schemas import BRONZE_SCHEMA

UTC = dt.timezone.utc
LOG_TIME = dt.datetime(2026, 3, 14, 8, 1, 30, tzinfo=UTC)
_PLACE = {"latitude": -41.28125, "longitude": 174.78125, "timezone": "Pacific/Auckland", "elevation": 31.0}
_READING = {"time": "2026-03-14T08:45", "interval": 900, "temperature_2m": 16.4, "relative_humidity_2m": 77,
            "wind_speed_10m": 23.8, "weather_code": 3}


def doc(**fields):
    """The text of a valid document with some fields given another value, or
    left out if the value is ``...``."""
    given = lambda part: {k: v for k, v in {**part, **{f: x for f, x in fields.items() if f in part}}.items() if v is not ...}
    return json.dumps({**given(_PLACE), "current": given(_READING)})


def bronze(spark, texts, log_times=None, offsets=None, partitions=None):
    """Bronze rows for ``texts``; offsets count from 0 unless given."""
    n = len(texts)
    log_times = log_times or [LOG_TIME] * n
    offsets = offsets or list(range(n))
    partitions = partitions or [0] * n
    rows = [(None, t, "weather", p, o, ts) for t, p, o, ts in zip(texts, partitions, offsets, log_times)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
