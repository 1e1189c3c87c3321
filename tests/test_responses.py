import datetime as dt

from pyspark.sql import functions as F

from nimbus.operators import responses
from nimbus.sources.fetch import ANSWER_SCHEMA, fetch_observations, request_params

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
GOOD = '{"current": {"temperature_2m": 1, "relative_humidity_2m": 2, "wind_speed_10m": 3, "weather_code": 4}}'


def answers(spark, rows):
    return spark.createDataFrame(
        [(i, 1, T0, s, 10, b, None) for i, (s, b) in enumerate(rows)],
        "response_id bigint, location_id bigint, requested_at timestamp, status int, elapsed_ms int, body string, error string")


def test_fetch_error_kinds(spark):
    df = answers(spark, [(None, None), (503, GOOD), (200, "<html>"), (200, ""), (200, None), (200, "  42 "),
                         (200, "{}"), (204, GOOD)])
    kinds = {r.response_id: r.kind for r in responses.fetch_errors(df).collect()}
    assert kinds == {0: "transport", 1: "http", 2: "json", 3: "json", 4: "json"}


def test_publish_decision_reasons_and_repeats(spark):
    df = answers(spark, [(None, None), (429, GOOD), (200, "{trunc"), (200, '{"current": {}}'), (200, GOOD), (204, GOOD)])
    df = df.unionByName(df.where("response_id = 4"))
    decided = responses.publish_decision(df)
    reasons = {r.response_id: r.reason for r in decided.collect()}
    assert reasons == {0: "no_answer", 1: "http_status", 2: "not_json", 3: "bad_shape", 4: None, 5: "http_status"}
    assert [r.value for r in responses.accepted_documents(decided).collect()] == [GOOD]


def test_requests_only_for_active_locations(spark):
    loc = spark.createDataFrame([(1, 36.8065, 10.1815, True), (2, 1.0, 2.0, False), (3, 36.8065, 10.1815, True)],
                                "location_id bigint, latitude double, longitude double, active boolean")
    rows = responses.fetch_requests(loc, "Africa/Tunis").orderBy("location_id").collect()
    assert [r.location_id for r in rows] == [1, 3]
    assert rows[0].variables == "temperature_2m,relative_humidity_2m,wind_speed_10m,weather_code"
    assert rows[0].timeout_seconds == 10 and rows[0].timezone == "Africa/Tunis"
    assert request_params(rows[0].asDict())["current"] == rows[0].variables


class EchoTransport:
    """Made-up answers for the test: status 200 with the requested point."""

    def fetch(self, request):
        if request["location_id"] == 3:
            return None, None, "ConnectionError: made up for the test"
        return 200, '{"latitude": %s}' % request["latitude"], None


def test_fetch_runs_one_call_per_request(spark):
    loc = spark.createDataFrame([(i, float(i), 0.0, True) for i in range(1, 6)],
                                "location_id bigint, latitude double, longitude double, active boolean")
    out = fetch_observations(responses.fetch_requests(loc, "Africa/Tunis"), EchoTransport, partitions=2)
    assert out.schema == ANSWER_SCHEMA
    rows = {r.location_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].body == '{"latitude": 2.0}' and rows[3].status is None and "made up" in rows[3].error
    assert out.where(F.col("status") == 200).count() == 4


def test_encoded_documents_write_null_members(spark):
    import json

    from nimbus.functions.json_doc import encode_json
    df = spark.createDataFrame([("Tunis", None, 0.0)], "city string, note string, t double")
    raw = df.select(encode_json(F.struct("city", "note", F.struct(F.col("t").alias("temperature_2m")).alias("current")))
                    .alias("v")).first().v
    assert json.loads(bytes(raw).decode("utf-8")) == {"city": "Tunis", "note": None, "current": {"temperature_2m": 0.0}}
