"""Fields and types that raw documents hold, to notice when their format changes.

Documents nest to any depth and their fields are not known beforehand, which a
fixed schema cannot express, so each one is walked in Python. Tasks hand on one
row for each path and type of a batch, not one for each value.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
# Numbers are told by the way they are written; their values are not needed.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=lambda _: 0.0)


def held_types(text: str | None) -> set[tuple[str, str]]:
    """Every ``(path, type)`` that one document holds.

    A member's path is ``<object>.<name>`` and an array's elements share
    ``<array>[]``; the whole document is ``$``. A text that is null, empty, not
    one complete JSON value, or nested too deeply for the parser is ``broken``.
    """
    try:
        left = [("$", _DECODER.decode(text or ""))]
    except (ValueError, RecursionError):
        return {("$", "broken")}
    found = set()
    while left:
        path, value = left.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            left += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


def _survey(batches):
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for text, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for field in held_types(text):
                known = seen.setdefault(field, [0, at, at])
                known[:] = known[0] + 1, min(known[1], at), max(known[2], at)
        # Half of a surrogate pair, which JSON can spell out, is no character.
        paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]
        counts, first, last = zip(*seen.values()) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([kind for _, kind in seen], pa.string()),
             *[pa.array(c, pa.int64()) for c in (counts, first, last)]], ["path", "type", "messages", "first", "last"])


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Per path and type in the raw documents: the number of messages that hold
    it, and the log times of the first and the last of them.

    Every message counts, repeats too, so those of path ``$`` add up to the
    number of rows.
    """
    return (bronze.select("raw_json", F.unix_micros("kafka_timestamp").alias("at"))
            .mapInArrow(_survey, "path string, type string, messages bigint, first bigint, last bigint")
            .groupBy("path", "type").agg(F.sum("messages").alias("messages"),
                                         F.timestamp_micros(F.min("first")).alias("first_seen"),
                                         F.timestamp_micros(F.max("last")).alias("last_seen")))
