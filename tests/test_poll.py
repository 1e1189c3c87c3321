"""Polling the forecast service: transports, publishing and the whole run."""

import collections
import http.client
import io
import time
import urllib.error

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.operators import merge, rollup, serving
from nimbus.operators.latest import latest_per_key
from nimbus.operators.clean import clean_observations
from nimbus.operators.responses import fetch_requests, publish_decision
from nimbus.plans import queries as q
from nimbus.plans import stateful as st
from nimbus.plans.catalog import Tables
from nimbus.plans.jobs import RejectedAnswers, poll_job
from nimbus.sources.fetch import ANSWER_SCHEMA, NOT_RECORDED, HttpTransport, ask_all, fetch_observations, fetch_with_retries, recorded_answers, usable
from nimbus.sources.topic import FileTopic, from_kafka
from nimbus.sources.workspace import new_run_dir
from tests import bruteforce as bf
from tests.fixtures import doc
from tests.helpers import spark_bag

ANSWER = doc()


class OneBadAnswer:
    """Answers every request with one document, but location 2 with an error page."""

    def fetch(self, request):
        return (503, "<html>busy</html>", None) if request["location_id"] == 2 else (200, ANSWER, None)


class AllGood:
    def fetch(self, request):
        return 200, ANSWER, None


def locations(spark, n):
    return spark.range(n).select(F.col("id").alias("location_id"), F.lit(1.5).alias("latitude"), F.lit(2.5).alias("longitude"),
                                 (F.col("id") != 3).alias("active"))


def test_answers_are_published_and_failures_quarantined(spark):
    run = new_run_dir(spark, "test-poll")
    topic = FileTopic(f"{run}/topic")
    accepted = poll_job(spark, locations(spark, 5), topic, run, lambda r: fetch_observations(r, OneBadAnswer, 2))
    assert sorted(r.location_id for r in accepted.collect()) == [0, 1, 4]
    assert [r.reason for r in spark.read.parquet(f"{run}/rejected").collect()] == ["http_status"]
    published = topic.read_batch(spark).collect()
    assert [bytes(r.value).decode() for r in published] == [ANSWER] * 3
    assert len({r.offset for r in published}) == 3 and all(r.key is None for r in published)


def test_a_rejected_answer_can_fail_the_run_before_anything_is_published(spark):
    run = new_run_dir(spark, "test-poll")
    with pytest.raises(RejectedAnswers, match="1 answer"):
        poll_job(spark, locations(spark, 3), FileTopic(f"{run}/topic"), run, lambda r: fetch_observations(r, OneBadAnswer, 2),
                 fail_on_rejection=True)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        FileTopic(f"{run}/topic").read_batch(spark).count()


def test_the_run_carries_recorded_answers_into_the_serving_table(spark, small):
    t = Tables(spark, small)
    polled = t.responses().join(t.locations().where("active"), "location_id", "left_semi").dropDuplicates(["response_id"])
    documents = st.publish_job(spark, polled, FileTopic(new_run_dir(spark, "t")), new_run_dir(spark, "test-run"))
    raw = documents.select(F.lit(None).cast("string").alias("kafka_key"), F.col("value").alias("raw_json"), F.lit("weather").alias("topic"),
                           F.lit(0).alias("partition"), F.col("response_id").alias("offset"), F.col("requested_at").alias("kafka_timestamp"))
    silver = merge.merge_newer_wins(t.observations(), latest_per_key(clean_observations(raw)))
    gold = merge.merge_changed_only(t.gold(), rollup.hourly_rollup(silver, q.DEFAULT_AS_OF))
    expect = serving.serving_upsert(serving.serving_form(gold), t.serving()).drop("written")
    assert spark_bag(st.poll_to_serving(spark, small)) == spark_bag(expect)


def test_one_answer_for_each_polled_location(spark, small):
    t = Tables(spark, small)
    assert spark_bag(st.fetch_observations(spark, small).select("location_id")) == spark_bag(
        t.locations().where("active").select("location_id").distinct())
    live = st.fetch_observations(spark, small, fetch=lambda r: fetch_observations(r, AllGood, 2))
    assert {r.raw_json for r in live.collect()} == {ANSWER} and live.count() == t.locations().where("active").count()


def test_a_location_without_a_recorded_answer_gets_a_404(spark):
    log = spark.createDataFrame([(1, 0, 200, "{}"), (2, 0, 503, "busy"), (3, 1, 200, "{}")], "response_id long, location_id long, status int, body string")
    log = log.select("*", F.timestamp_seconds("response_id").alias("requested_at"), F.lit(5).alias("elapsed_ms"), F.lit(None).cast("string").alias("error"))
    answers = recorded_answers(log, newest_only=True)(fetch_requests(locations(spark, 5), "GMT"))
    assert answers.columns == ANSWER_SCHEMA.fieldNames()
    assert {r.location_id: (r.status, r.body) for r in answers.collect()} == {0: (503, "busy"), 1: (200, "{}"), 2: NOT_RECORDED, 4: NOT_RECORDED}


class Broken(io.BytesIO):
    status = 200

    def read(self, *_):
        raise http.client.IncompleteRead(b"{")


@pytest.mark.parametrize("failure,status", [
    (http.client.RemoteDisconnected("gone"), None), (TimeoutError("slow"), None), (urllib.error.URLError("no route"), None),
    (urllib.error.HTTPError("http://x", 503, "busy", {}, Broken()), 503), (None, None)])
def test_http_failures_become_answers(monkeypatch, failure, status):
    def answer(*_, **__):
        if failure:
            raise failure
        return Broken()
    monkeypatch.setattr("urllib.request.urlopen", answer)
    request = {"latitude": 1, "longitude": 2, "variables": "x", "timezone": "GMT", "timeout_seconds": 1}
    got, body, error = HttpTransport().fetch(request)
    assert got == status and body is None and (error is None) == (status is not None)


class Recovering:
    """Fails twice for odd locations, always for location 4, and is slow for location 0."""

    def __init__(self):
        self.asked, self.open, self.most = collections.Counter(), 0, 0

    def fetch(self, request):
        self.open += 1
        self.most = max(self.most, self.open)
        place = request["location_id"]
        time.sleep(0.5 if place == 0 else 0.01)
        self.asked[place] += 1
        self.open -= 1
        if place == 4 or (place % 2 and self.asked[place] < 3):
            return [(503, "busy", None), (None, None, "no route"), (200, '{"current": {}}', None)][self.asked[place] % 3]
        return 200, ANSWER, None


def test_failed_locations_are_asked_again_and_hold_up_no_other():
    transport, delay = Recovering(), 0.3
    requests = [{"location_id": n} for n in range(12)]
    began = time.monotonic()
    answers = [(time.monotonic() - began, a) for a in ask_all(transport, requests, open_requests=3, retries=2, delay=delay)]
    assert transport.most <= 3 and transport.asked == {n: 3 if n % 2 or n == 4 else 1 for n in range(12)}
    good = {a["location_id"] for _, a in answers if usable(a)}
    assert good == set(range(12)) - {4} and len({a["response_id"] for _, a in answers}) == len(answers) == 26
    first = {a["location_id"]: at for at, a in reversed(answers)}
    # All others are answered once while location 0 is slow and the failed ones wait.
    assert all(at < 0.3 for place, at in first.items() if place)
    assert max(at for at, _ in answers) < 1.5


def test_every_attempt_of_a_poll_is_recorded(spark):
    run = new_run_dir(spark, "test-poll")
    fetch = lambda r: fetch_with_retries(r, OneBadAnswer, delay=0.01, partitions=2)
    accepted = poll_job(spark, locations(spark, 5), FileTopic(f"{run}/topic"), run, fetch)
    assert sorted(r.location_id for r in accepted.collect()) == [0, 1, 4]
    assert [(r.location_id, r.reason) for r in spark.read.parquet(f"{run}/rejected").collect()] == [(2, "http_status")] * 3


@pytest.mark.parametrize("retries", [0, 2])
def test_rounds_match_a_replay_of_the_log(spark, odd, retries):
    answers, active = {}, {r["location_id"] for r in bf.read(odd, "locations") if r["active"]}
    reasons = {r.response_id: r.reason for r in publish_decision(Tables(spark, odd).responses()).collect()}
    for r in bf.read(odd, "api_responses"):
        if r["location_id"] in active:
            answers.setdefault(r["location_id"], {})[r["requested_at"], r["response_id"]] = r
    expect = []
    for place, log in answers.items():
        log, number = [log[k] for k in sorted(log)], 0
        while log:
            number, used = number + 1, 1
            while reasons[log[used - 1]["response_id"]] and used <= retries and used < len(log):
                used += 1
            last = log[used - 1]
            expect.append((place, number, used, last["response_id"], last["body"], reasons[last["response_id"]]))
            log = log[used:]
    assert sorted(map(tuple, st.retrying_poll(spark, odd, retries).collect())) == sorted(expect)


def test_kafka_records_get_the_envelope_names(spark):
    # The schema that Spark documents for its Kafka source.
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType()),
                           T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("timestamp", T.TimestampType()), T.StructField("timestampType", T.IntegerType())])
    assert from_kafka(spark.createDataFrame([(None, b"{}", "weather", 0, 7, None, 0)], schema)).first().timestamp_type == 0
