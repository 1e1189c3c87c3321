"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from nimbus.functions.compare import metrics_differ, newer_version, null_safe_same
from nimbus.functions.json_doc import (
    encode_json,
    is_json_value,
    parse_payload,
    passes_shape_gate,
)
from nimbus.functions.timeutil import (
    hour_in_zone,
    parse_local_time,
    wall_clock,
    wall_clock_text,
    utc_date,
)

__all__ = [
    "encode_json", "hour_in_zone", "is_json_value", "metrics_differ",
    "newer_version", "null_safe_same", "parse_local_time", "parse_payload",
    "passes_shape_gate", "utc_date", "wall_clock", "wall_clock_text",
]
