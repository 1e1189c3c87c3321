import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from nimbus.functions import is_json_value, passes_shape_gate
from nimbus.operators import clean, gate, responses
from nimbus.plans import queries as q
from nimbus.plans.catalog import Tables
from tests import bruteforce as bf
from tests.fixtures import LOG_TIME, bronze, doc
from tests.helpers import spark_bag


def kept_offsets(df):
    return sorted(r.offset for r in df.select("offset").collect())


# Each rule just within its limit, just beyond it, and without a value.
RULE_CASES = [
    ("relative_humidity_2m", [0, 100], [-1, 101, None, ...]),
    ("wind_speed_10m", [0.0, 0.1, 300], [-0.1, None, ...]),
    ("temperature_2m", [0.0, -89.2, 56.7], [None, ..., "16.4"]),
    ("elevation", [0, -430.5], [None, ...]),
    ("latitude", [0.0, 90], [None, ..., [1]]),
    ("longitude", [-180, 0.0], [None, ..., {}]),
    ("timezone", ["", "GMT"], [None, ..., 1, ["GMT"]]),
    ("time", ["2026-01-01T00:00"], [None, ..., "", 20260101]),
]


@pytest.mark.parametrize("field,good,bad", RULE_CASES)
def test_each_rule_at_its_limits(spark, field, good, bad):
    texts = [doc(**{field: value}) for value in good + bad]
    assert kept_offsets(clean.clean_observations(bronze(spark, texts))) == list(range(len(good)))


# Text that goes wrong after a valid start, made up for the test.
@pytest.mark.parametrize("text", [doc() + " trailing", doc() + doc(), doc() + ',"more":1', doc()[:-1], doc().replace('"', "'"),
                                  "{}],[{}", doc() + "]"])
def test_text_that_is_not_one_document_is_broken(spark, text):
    row = clean.parse_flatten(bronze(spark, [text])).first()
    assert all(row[c] is None for c in bf.SILVER[:9])
    assert not gate.shape_gate(bronze(spark, [text])).first().passed


def test_number_tokens_and_number_texts_differ(spark):
    token, text = doc(wind_speed_10m=math.nan), doc(wind_speed_10m="NaN", elevation="Infinity")
    first, second = clean.parse_flatten(bronze(spark, [token, text])).orderBy("offset").collect()
    assert math.isnan(first.wind_speed_10m)
    assert second.wind_speed_10m is None and second.elevation is None and second.temperature_2m == first.temperature_2m


def test_gate_parses_each_document_once(spark):
    plan = bronze(spark, [doc()]).where(passes_shape_gate(F.col("raw_json")))._jdf.queryExecution().optimizedPlan().toString()
    # One for every text, and one for texts with brackets of their own.
    assert plan.count("from_json") == 2


def test_a_text_cannot_pass_by_closing_the_wrapping_it_is_parsed_in(spark):
    # Broken on purpose: each goes on after a complete document.
    tails = ['],"x":[1', '],"nimbus_end_of_document":true} and more', ',"nimbus_end_of_document":true} and more', '],"documents":[1', '}', ']', ',1',
             ',"x":1', '],"nimbus_end_of_document":true}]', ',"a"],"documents":[{}']
    whole = ['[1, {"a": [2]}]', '{"b": "]"}', '[]', ' "],[" ', doc()[:-1] + ', "minutely_15": {"time": ["a", "b"], "x": [NaN]}}']
    rows = bronze(spark, [doc() + tail for tail in tails] + whole)
    assert [r.ok for r in rows.select(is_json_value(F.col("raw_json")).alias("ok")).collect()] == [False] * len(tails) + [True] * len(whole)
    assert kept_offsets(clean.clean_observations(rows)) == [len(rows.collect()) - 1]
    assert [r.passed for r in gate.shape_gate(rows).collect()].count(True) == 1
    answers = rows.selectExpr("offset AS response_id", "offset AS location_id", "kafka_timestamp AS requested_at", "200 AS status", "raw_json AS body")
    assert responses.publish_decision(answers).where("reason = 'not_json'").count() == len(tails)


def test_null_weather_code_and_nan_wind_are_kept(spark):
    texts = [doc(weather_code=None), doc(weather_code=...), doc(wind_speed_10m=math.nan)]
    out = clean.clean_observations(bronze(spark, texts))
    assert kept_offsets(out) == [0, 1, 2]
    assert math.isnan(out.where("offset = 2").first().wind_speed_10m)


def test_broken_json_and_mistyped_humidity_are_dropped(spark):
    texts = ['{"latitude": 36.8, "longitude": 10.1, "current": {"time":', doc(relative_humidity_2m=60.0),
             doc(relative_humidity_2m="60")]
    parsed = clean.parse_flatten(bronze(spark, texts)).orderBy("offset").collect()
    assert all(parsed[0][c] is None for c in bf.SILVER[:9])
    assert parsed[1].relative_humidity_2m is None and parsed[1].temperature_2m == 16.4
    assert parsed[2].relative_humidity_2m is None
    assert clean.clean_observations(bronze(spark, texts)).count() == 0


def test_non_object_documents_null_every_field(spark):
    texts = ["[]", "42", '"bad"', "null", "true", "", None, '{"latitude": 1.0, "current": "unavailable"}']
    rows = clean.parse_flatten(bronze(spark, texts)).orderBy("offset").collect()
    for r in rows[:7]:
        assert all(r[c] is None for c in bf.SILVER[:9])
    assert rows[7].latitude == 1.0 and rows[7].temperature_2m is None


def test_observation_time_layouts(spark):
    texts = [doc(time="2026-03-05T12:30"), doc(time="2026-03-05T12:30:15"), doc(time="2026-03-05T12:30:00+02:00"),
             doc(time="not-a-time"), doc(time="2026-02-30T12:30"), doc(time="2026-13-05T12:30"),
             doc(time="05/03/2026 12:30"), doc(time=""), doc(time="2026-03-05")]
    got = [r.t for r in clean.parse_flatten(bronze(spark, texts)).orderBy("offset")
           .select(F.unix_micros("weather_time").alias("t")).collect()]
    expect = [bf.parse_time(t) for t in ["2026-03-05T12:30", "2026-03-05T12:30:15", "2026-03-05T12:30:00+02:00"]]
    assert got[:3] == [round(e.timestamp() * 1e6) for e in expect]
    assert got[0] == round(dt.datetime(2026, 3, 5, 11, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert got[3:] == [None] * 6


def test_strict_time_raises(spark):
    with pytest.raises(Exception, match="unparseable observation time"):
        clean.parse_flatten(bronze(spark, [doc(time="not-a-time")]), strict_time=True).collect()


def test_reasons_list_every_failed_rule_in_order(spark):
    texts = ["{bad", doc(temperature_2m=None, wind_speed_10m=-2.0), doc()]
    out = {r.offset: r.reasons for r in clean.rejected_observations(bronze(spark, texts)).collect()}
    assert out[0] == bf.REQUIRED + ["relative_humidity_2m", "wind_speed_10m"]
    assert out[1] == ["temperature_2m", "wind_speed_10m"]
    assert 2 not in out


@pytest.mark.parametrize("text,passed", [
    (None, False), ("[]", False), ('"bad"', False), ("42", False), ("{}", False),
    ('{"current": null}', False), ('{"current": []}', False), ('{"current": "bad"}', False),
    ('{"current": {}}', False),
    ('{"current": {"relative_humidity_2m": 0, "wind_speed_10m": 0, "weather_code": 0}}', False),
    ('{"current": {"temperature_2m": 0, "wind_speed_10m": 0, "weather_code": 0}}', False),
    ('{"current": {"temperature_2m": 0, "relative_humidity_2m": 0, "weather_code": 0}}', False),
    ('{"current": {"temperature_2m": 0, "relative_humidity_2m": 0, "wind_speed_10m": 0}}', False),
    ('{"current": {"temperature_2m": 0, "relative_humidity_2m": 0, "wind_speed_10m": 0, "weather_code": 0}}', True),
    ('{"current": {"time": "x", "temperature_2m": 0, "relative_humidity_2m": 0, "wind_speed_10m": 0, "weather_code": 0}}', True),
    ('{"current": {"temperature_2m": null, "relative_humidity_2m": null, "wind_speed_10m": null, "weather_code": null}}', True),
    ('{"current": {"Temperature_2m": 0, "relative_humidity_2m": 0, "wind_speed_10m": 0, "weather_code": 0}}', False),
    ('{"current": {"temperature_2m": 1, "relative_humidity_2m": 2, "wind_speed_10m": 3, "weather_code": 4}, "x": ', False),
])
def test_shape_gate(spark, text, passed):
    assert gate.shape_gate(bronze(spark, [text])).first().passed is passed


def test_gate_and_filter_disagree_by_design(spark):
    texts = [doc(), doc(temperature_2m=None), doc(weather_code=...), "{bad"]
    got = {(r.passes_gate, r.passes_filter): r.message_count
           for r in gate.gate_filter_matrix(bronze(spark, texts)).collect()}
    assert got == {(True, True): 1, (True, False): 1, (False, True): 1, (False, False): 1}


@pytest.mark.parametrize("name,passes", [
    ("filter_required", lambda r: all(r[c] is not None for c in bf.REQUIRED)),
    ("filter_humidity_range", lambda r: r["relative_humidity_2m"] is not None and 0 <= r["relative_humidity_2m"] <= 100),
    ("filter_wind_lower_bound", lambda r: r["wind_speed_10m"] is not None and not r["wind_speed_10m"] < 0),
])
def test_single_rules_match_row_by_row_model(spark, odd, name, passes):
    parsed = [bf.parse(r) for r in bf.read(odd, "weather_feed")]
    assert spark_bag(getattr(q, name)(spark, odd)) == bf.bag([[p[c] for c in bf.SILVER] for p in parsed if passes(p)])


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_parse_clean_and_gate_match_row_by_row_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    feed = bf.read(folder, "weather_feed")
    parsed = [bf.parse(r) for r in feed]
    valid = [p for p in parsed if not bf.reasons(p)]
    assert spark_bag(q.parse_flatten(spark, folder)) == bf.bag([[p[c] for c in bf.SILVER] for p in parsed])
    assert spark_bag(q.clean_observations(spark, folder)) == bf.bag([[p[c] for c in bf.SILVER] for p in valid])
    assert spark_bag(q.shape_gate(spark, folder)) == bf.bag(
        [(r["topic"], r["partition"], r["offset"], bf.gate(r["value"])) for r in feed])
    rejected = clean.rejected_observations(Tables(spark, folder).bronze())
    expect = [(r["topic"], r["partition"], r["offset"], r["timestamp"],
               None if r["value"] is None else r["value"].decode("utf-8"), bf.reasons(p))
              for r, p in zip(feed, parsed) if bf.reasons(p)]
    assert spark_bag(rejected) == bf.bag(expect)
    assert len(valid) + len(expect) == len(feed)


def test_decode_keeps_text_byte_for_byte(spark, odd):
    feed = bf.read(odd, "weather_feed")
    expect = [(None if r["key"] is None else r["key"].decode("utf-8"),
               None if r["value"] is None else r["value"].decode("utf-8"),
               r["topic"], r["partition"], r["offset"], r["timestamp"]) for r in feed]
    assert spark_bag(q.decode_envelope(spark, odd)) == bf.bag(expect)


def test_lineage_is_carried(spark):
    row = clean.parse_flatten(bronze(spark, [doc()], partitions=[7], offsets=[42])).select(
        "topic", "partition", "offset", F.unix_micros("kafka_timestamp").alias("ts")).first()
    assert (row.topic, row.partition, row.offset) == ("weather", 7, 42)
    assert row.ts == round(LOG_TIME.timestamp() * 1e6)


def test_quarantine_summary_counts_each_failed_rule(spark, odd):
    feed = bf.read(odd, "weather_feed")
    counts = {}
    for r in feed:
        for rule in bf.reasons(bf.parse(r)):
            k = (r["timestamp"].astimezone(dt.timezone.utc).date(), rule)
            counts[k] = counts.get(k, 0) + 1
    assert spark_bag(q.quarantine_summary(spark, odd)) == bf.bag([(*k, n) for k, n in counts.items()])
