"""The history of observations and of the documents' fields."""

import datetime as dt
from itertools import groupby

import pytest

from nimbus.operators.clean import clean_observations
from nimbus.operators.drift import held_types, schema_drift
from nimbus.operators.history import VALUES, observation_history
from nimbus.operators.latest import latest_per_key
from nimbus.plans import queries as q
from tests import bruteforce as bf
from tests.fixtures import LOG_TIME, bronze, doc
from tests.helpers import spark_bag


def expected_history(records):
    """Each key's values at every log time, equal neighbours joined."""
    rows = [p for p in map(bf.parse, records) if not bf.reasons(p)]
    out = []
    for key, versions in groupby(sorted(rows, key=lambda r: (bf.key(r), bf.version(r))), key=bf.key):
        in_force = {v["kafka_timestamp"]: tuple(bf.canon(v[c]) for c in VALUES) for v in versions}
        periods = [(values, next(at for at, _ in times)) for values, times in groupby(in_force.items(), key=lambda x: x[1])]
        ends = [at for _, at in periods[1:]] + [None]
        out += [(*key, *values, at, end) for (values, at), end in zip(periods, ends)]
    return bf.bag(out)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_history_equals_the_values_at_every_log_time(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert spark_bag(q.observation_history(spark, folder)) == expected_history(bf.read(folder, "weather_feed"))


def test_open_periods_hold_the_newest_values(spark, medium):
    now = q.observation_history(spark, medium).where("valid_to IS NULL").select("latitude", "longitude", "weather_time", *VALUES)
    assert spark_bag(now) == spark_bag(q.latest_per_key(spark, medium).select(*now.columns))


def test_returning_values_get_a_new_period(spark):
    later = lambda minutes: LOG_TIME + dt.timedelta(minutes=minutes)
    texts = [doc(temperature_2m=t) for t in (10.5, 10.5, 12.0, 10.5, 99.0, 10.5)]
    # The 99 degrees are outranked at their own log time by a higher offset.
    rows = clean_observations(bronze(spark, texts, [later(m) for m in (0, 1, 2, 3, 4, 4)]))
    found = observation_history(rows).orderBy("valid_from").collect()
    assert [r.temperature_2m for r in found] == [10.5, 12.0, 10.5]
    assert [r.valid_from for r in found[1:]] == [r.valid_to for r in found[:-1]]
    assert found[-1].valid_to is None
    assert latest_per_key(rows).first().temperature_2m == 10.5


def test_types_are_told_by_the_way_values_are_written():
    text = '{"a": [1, 2.0, -3e2, NaN, [true]], "A": {"b": null, "b.c": "x"}, "n": ' + "9" * 5000 + "}"
    assert held_types(text) == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "integer"), ("$.a[]", "decimal"), ("$.a[]", "array"), ("$.a[][]", "boolean"),
        ("$.A", "object"), ("$.A.b", "null"), ("$.A.b.c", "string"), ("$.n", "integer")}
    assert held_types(" 7 ") == {("$", "integer")}
    for broken in (None, "", " ", "{", "{} {}", "{'a': 1}", '{"a": 1}]', "[" * 200_000, "nan"):
        assert held_types(broken) == {("$", "broken")}


def test_fields_are_counted_once_a_message(spark):
    times = [LOG_TIME + dt.timedelta(hours=h) for h in (5, 1, 3, 2)]
    # The last member name is half of a surrogate pair, made up for the test.
    found = {(r.path, r.type): (r.messages, r.last_seen - r.first_seen) for r in schema_drift(
        bronze(spark, ['{"a": [1, 1]}', '{"a": [1]}', None, '{"\\ud800": 1}'], times)).collect()}
    assert found == {("$", "object"): (3, dt.timedelta(hours=4)), ("$", "broken"): (1, dt.timedelta()),
                     ("$.a", "array"): (2, dt.timedelta(hours=4)), ("$.a[]", "integer"): (2, dt.timedelta(hours=4)),
                     ("$.?", "integer"): (1, dt.timedelta())}
    assert schema_drift(bronze(spark, ["{}"]).limit(0)).count() == 0


def test_whole_documents_add_up_to_the_feed(spark, medium):
    whole = q.schema_drift(spark, medium).where("path = '$'").collect()
    records = bf.read(medium, "weather_feed")
    assert sum(r.messages for r in whole) == len(records)
    assert {r.type: r.messages for r in whole}["object"] == sum(isinstance(bf._document(r["value"]), dict) for r in records)
