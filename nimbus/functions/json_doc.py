"""JSON document expressions: typed parse, key presence, validity and encoding.

One rule decides everywhere whether a text is JSON. Spark's parser stops after
the first complete value, so the text is parsed as the one element of an array
in an object that ends with a marker: the marker is only reached, and the array
has one element, if the text is one value with nothing after it. A text could
only close that array itself with a bracket of its own; one that holds such a
bracket is parsed again as a member of an object, where after a complete value
no text can go on that could go on in an array. Quotes must be double; the bare
tokens NaN and Infinity are numbers; a repeated member name is allowed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus.schemas import CORRUPT_RECORD, PAYLOAD_TYPE, REQUIRED_CURRENT_KEYS

_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD, "allowSingleQuotes": "false"}
# No document has a member of this name, so only the end of the text shows it.
_END = "nimbus_end_of_document"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside a filter."""
    return F.get(F.transform(F.array(value), body), 0)


def _parse(text: Column, document_type: str = "STRING") -> Column:
    fields = f"documents ARRAY<{document_type}>, {_END} BOOLEAN, {CORRUPT_RECORD} STRING"
    return F.from_json(F.concat(F.lit('{"documents":['), text, F.lit(f'],"{_END}":true}}')), fields, _OPTIONS)


def _document(parsed: Column) -> Column:
    return F.get(parsed["documents"], 0)


def _faultless(parsed: Column, text: Column) -> Column:
    whole = parsed[_END] & (F.size(parsed["documents"]) == 1) & parsed[CORRUPT_RECORD].isNull()
    return F.coalesce(whole & (~F.contains(text, F.lit("]")) | _is_member(text)), F.lit(False))


def _is_member(text: Column) -> Column:
    """True when an object whose member is the text, then a marker, parses whole."""
    fields = f"document STRING, {_END} BOOLEAN, {CORRUPT_RECORD} STRING"
    parsed = F.from_json(F.concat(F.lit('{"document":'), text, F.lit(f',"{_END}":true}}')), fields, _OPTIONS)
    return _let(parsed, lambda p: F.coalesce(p[_END] & p[CORRUPT_RECORD].isNull(), F.lit(False)))


def is_json_value(text: Column) -> Column:
    """True when the text holds one JSON value of any kind, white space around
    it allowed; false for null, empty or malformed text."""
    return _let(_parse(text), lambda p: _faultless(p, text))


def parse_payload(text: Column) -> Column:
    """The document's fields as the payload declares them, or null.

    A field of the wrong JSON type (humidity ``60.0`` or ``"60"``, a numeric
    time zone) nulls only itself, and a ``current`` that is not an object nulls
    only ``current``. A broken text or one that is not an object is null. A
    second parse, which reads no values, tells mistyped fields from broken text
    and runs only for the rare rows whose typed parse found a fault.
    """
    return _let(_parse(text, PAYLOAD_TYPE), lambda p: F.when(_faultless(p, text) | is_json_value(text), _document(p)))


def json_string(value: Column) -> Column:
    """A VARIANT value as text if the document held a string there, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def number_not_text(number: Column, text: Column, path: str) -> Column:
    """``number`` unless the document held it as the *text* "NaN" or "Infinity",
    which Spark reads as numbers too. Ordinary numbers are not looked at twice."""
    nested = "VARIANT"
    for name in reversed(path.split(".")):
        nested = f"STRUCT<{name}: {nested}>"
    value = _document(_parse(text, nested))
    for name in path.split("."):
        value = value[name]
    odd = F.isnan(number) | (F.abs(number) == F.lit(float("inf")))
    return F.when(~F.coalesce(odd, F.lit(False)) | (F.schema_of_variant(value) != "STRING"), number)


def passes_shape_gate(text: Column) -> Column:
    """True when the text is a JSON object whose ``current`` is an object
    holding every required key; values are not examined."""
    required = F.array(*[F.lit(k) for k in REQUIRED_CURRENT_KEYS])
    return _let(_parse(text, "STRUCT<current: MAP<STRING, STRING>>"), lambda p: _faultless(p, text) & F.coalesce(
        F.size(F.array_except(required, F.map_keys(_document(p)["current"]))) == 0, F.lit(False)))


def encode_json(record: Column) -> Column:
    """Encode a record as UTF-8 JSON bytes, writing null fields out."""
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")
