"""A plain-Python model of the refinery, row by row, used as the expected
answer for the Spark operators on small tables."""

import collections
import datetime as dt
import json
import math
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TUNIS = ZoneInfo("Africa/Tunis")
SILVER = ["latitude", "longitude", "timezone", "elevation", "weather_time", "temperature_2m",
          "relative_humidity_2m", "wind_speed_10m", "weather_code", "topic", "partition", "offset",
          "kafka_timestamp"]
REQUIRED = ["latitude", "longitude", "timezone", "elevation", "weather_time", "temperature_2m"]
GATE_KEYS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code"]
_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?([+-]\d{2}:\d{2})?$")


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _number(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def _integer(x):
    return x if isinstance(x, int) and not isinstance(x, bool) and -2**31 <= x < 2**31 else None


def parse_time(text, zone=TUNIS):
    if not isinstance(text, str):
        return None
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, off = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    if off:
        sign = 1 if off[0] == "+" else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        return local.replace(tzinfo=tz).astimezone(UTC)
    return local.replace(tzinfo=zone).astimezone(UTC)


def _document(value):
    if value is None:
        return None
    try:
        return json.loads(value.decode("utf-8") if isinstance(value, bytes) else value)
    except ValueError:
        return None


def parse(record):
    """The thirteen Silver fields of one topic record."""
    out = dict.fromkeys(SILVER[:9])
    d = _document(record["value"])
    if isinstance(d, dict):
        out["latitude"], out["longitude"] = _number(d.get("latitude")), _number(d.get("longitude"))
        out["elevation"] = _number(d.get("elevation"))
        out["timezone"] = d.get("timezone") if isinstance(d.get("timezone"), str) else None
        c = d.get("current")
        if isinstance(c, dict):
            out["weather_time"] = parse_time(c.get("time"))
            out["temperature_2m"] = _number(c.get("temperature_2m"))
            out["wind_speed_10m"] = _number(c.get("wind_speed_10m"))
            out["relative_humidity_2m"] = _integer(c.get("relative_humidity_2m"))
            out["weather_code"] = _integer(c.get("weather_code"))
    out.update(topic=record["topic"], partition=record["partition"], offset=record["offset"],
               kafka_timestamp=record["timestamp"])
    return out


def reasons(row):
    out = [c for c in REQUIRED if row[c] is None]
    h, w = row["relative_humidity_2m"], row["wind_speed_10m"]
    if h is None or not 0 <= h <= 100:
        out.append("relative_humidity_2m")
    if w is None or not (w >= 0 or math.isnan(w)):
        out.append("wind_speed_10m")
    return out


def gate(value):
    d = _document(value)
    if not isinstance(d, dict) or not d:
        return False
    c = d.get("current")
    return isinstance(c, dict) and bool(c) and all(k in c for k in GATE_KEYS)


def key(row):
    return (row["latitude"], row["longitude"], row["weather_time"])


def version(row):
    return (row["kafka_timestamp"], row["offset"], row["partition"])


def latest(rows):
    best = {}
    for r in rows:
        if key(r) not in best or version(r) > version(best[key(r)]):
            best[key(r)] = r
    return list(best.values())


def hour(ts, zone=TUNIS):
    return ts.astimezone(zone).replace(minute=0, second=0, microsecond=0).astimezone(UTC)


def _max(xs):
    return math.nan if any(math.isnan(x) for x in xs) else max(xs)


def _min(xs):
    ys = [x for x in xs if not math.isnan(x)]
    return min(ys) if ys else math.nan


def rollup(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(hour(r["weather_time"]), r["latitude"], r["longitude"])].append(r)
    out = {}
    for k, rs in groups.items():
        t = [r["temperature_2m"] for r in rs]
        h = [r["relative_humidity_2m"] for r in rs]
        w = [r["wind_speed_10m"] for r in rs]
        out[k] = (sum(t) / len(t), _min(t), _max(t), sum(h) / len(h), sum(w) / len(w), _max(w), len(rs))
    return out


def merge_newer_wins(target, source):
    by_key = {key(s): s for s in source}
    held = {key(t) for t in target}
    out = [by_key[key(t)] if key(t) in by_key and version(by_key[key(t)]) > version(t) else t for t in target]
    return out + [s for k, s in by_key.items() if k not in held]


def canon(value):
    """Comparable form: instants as UTC epoch microseconds, NaN as text, floats rounded."""
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000) if value.tzinfo else value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows):
    return collections.Counter(tuple(canon(v) for v in r) for r in rows)
