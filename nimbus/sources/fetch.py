"""Poll the forecast service for a table of locations, on the executors.

Requests are planned as rows (:func:`nimbus.operators.responses.fetch_requests`)
and fetched with ``mapInArrow``: each task opens one transport and answers its
share of the requests, several at a time, so the number of open requests is
bounded. Failures are recorded as rows (status, error), never raised, so
one bad location cannot fail a whole poll. Spark may rerun a task, so write
the answers once (:func:`record_answers`) before using them.
"""

import heapq
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.operators.polling import DELAY, RETRIES
from nimbus.schemas import REQUIRED_CURRENT_KEYS

# The public forecast endpoint whose answers the feed holds.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

ANSWER_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# What a log of earlier polls answers for a location it does not hold, in the service's own form.
NOT_RECORDED = (404, '{"error":true,"reason":"not recorded"}')


def request_params(request: dict) -> dict:
    """Query parameters of one planned request."""
    return {
        "latitude": request["latitude"],
        "longitude": request["longitude"],
        "current": request["variables"],
        "timezone": request["timezone"],
    }


def _body(answer) -> str | None:
    """The text of an error answer, or null if the connection broke off."""
    try:
        return answer.read().decode("utf-8", "replace")
    except (http.client.HTTPException, OSError):
        return None


class HttpTransport:
    """GET over HTTPS with the standard library; the status is read before
    the body, and an error status keeps its body unparsed."""

    def __init__(self, base_url: str = FORECAST_URL):
        self.base_url = base_url

    def fetch(self, request: dict):
        """Return (status, body, error) for one request."""
        url = f"{self.base_url}?{urllib.parse.urlencode(request_params(request))}"
        try:
            with urllib.request.urlopen(url, timeout=request["timeout_seconds"]) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, _body(exc), None
        except (http.client.HTTPException, OSError, ValueError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


def usable(answer: dict) -> bool:
    """Whether an answer is worth publishing, or its location worth asking again."""
    try:
        current = json.loads(answer["body"] or "")["current"] if answer["status"] == 200 else None
        return isinstance(current, dict) and current.keys() >= set(REQUIRED_CURRENT_KEYS)
    except (ValueError, TypeError, LookupError, RecursionError):
        return False


def _ask(transport, request: dict, not_before: int) -> dict:
    """One attempt. Its id joins a second, which no other attempt for the
    location has, and the location."""
    started = time.time()
    status, body, error = transport.fetch(request)
    return {"response_id": max(int(started), not_before) << 32 | request["location_id"] & 0xFFFFFFFF, "location_id": request["location_id"],
            "requested_at": int(started * 1_000_000), "status": status,
            "elapsed_ms": None if status is None else int((time.time() - started) * 1000), "body": body, "error": error}


def ask_all(transport, requests: list[dict], open_requests: int, retries: int, delay: float) -> Iterator[dict]:
    """Every attempt's answer, as it comes in.

    At most ``open_requests`` are under way at once. A request whose answer is
    not usable waits for ``delay`` seconds outside of them, so a failing
    location holds up no other.
    """
    due = [(0.0, place, 0, 0) for place in range(len(requests))]  # when, which, attempts so far, earliest id
    running = {}
    with ThreadPoolExecutor(open_requests) as pool:
        while due or running:
            while due and due[0][0] <= time.monotonic() and len(running) < open_requests:
                _, place, attempts, second = heapq.heappop(due)
                running[pool.submit(_ask, transport, requests[place], second)] = place, attempts
            pause = max(due[0][0] - time.monotonic(), 0) if due and len(running) < open_requests else None
            if not running:
                time.sleep(pause)
                continue
            for done in wait(running, pause, FIRST_COMPLETED).done:
                place, attempts = running.pop(done)
                answer = done.result()
                if attempts < retries and not usable(answer):
                    heapq.heappush(due, (time.monotonic() + delay, place, attempts + 1, (answer["response_id"] >> 32) + 1))
                yield answer


_ANSWERS = pa.schema([("response_id", pa.int64()), ("location_id", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC")),
                      ("status", pa.int32()), ("elapsed_ms", pa.int32()), ("body", pa.string()), ("error", pa.string())])
# Answers handed back together.
_BATCH = 500


def fetch_observations(requests: DataFrame, transport_factory=HttpTransport, partitions: int = 64, open_requests: int = 16,
                       retries: int = 0, delay: float = DELAY) -> DataFrame:
    """One answer row per attempt: status, body text, error, timing.

    ``transport_factory`` is called once per task and must return an object
    with ``fetch(request: dict) -> (status, body, error)`` that threads may
    share. Requests are dealt out over ``partitions`` tasks with up to
    ``open_requests`` under way in each. A location whose answer could not be
    published is asked again after ``delay`` seconds, at most ``retries``
    times, and every attempt is returned. An answer's ``response_id`` joins the
    second of its request and the location, so ids follow time.
    """
    requests = requests.repartition(partitions, "location_id")

    def answer(batches):
        transport, answers = transport_factory(), []
        for batch in batches:
            for found in ask_all(transport, batch.to_pylist(), open_requests, retries, delay):
                answers.append(found)
                if len(answers) == _BATCH:
                    yield pa.RecordBatch.from_pylist(answers, _ANSWERS)
                    answers = []
        yield pa.RecordBatch.from_pylist(answers, _ANSWERS)

    return requests.mapInArrow(answer, ANSWER_SCHEMA)


def fetch_with_retries(requests: DataFrame, transport_factory=HttpTransport, retries: int = RETRIES, delay: float = DELAY, **options) -> DataFrame:
    """:func:`fetch_observations` as a schedule needs it: a passing fault costs no observation."""
    return fetch_observations(requests, transport_factory, retries=retries, delay=delay, **options)


def record_answers(spark: SparkSession, answers: DataFrame, path: str) -> DataFrame:
    """Write answers once, so later steps never trigger a second poll."""
    answers.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def recorded_answers(responses: DataFrame, newest_only: bool = False):
    """A fetch step that answers from a log of earlier polls, for replays and
    places without network: every distinct recorded response of the locations
    asked for, repeats of one response counted once. With ``newest_only`` every
    location gets one answer: its newest response, good or failed, or else
    ``NOT_RECORDED``."""
    def fetch(requests: DataFrame) -> DataFrame:
        asked = requests.select("location_id").distinct()
        answers = responses.join(asked, "location_id", "left_semi").select(*ANSWER_SCHEMA.fieldNames())
        if newest_only:
            newest = F.max_by(F.struct("*"), F.struct("requested_at", "response_id"))
            found = answers.groupBy("location_id").agg(newest.alias("newest"))
            missing = dict(zip(("status", "body"), map(F.lit, NOT_RECORDED)))
            return asked.join(found, "location_id", "left").select("location_id", *[
                F.when(F.col("newest").isNull(), missing.get(name)).otherwise(F.col("newest")[name]).alias(name)
                for name in ANSWER_SCHEMA.fieldNames() if name != "location_id"]).select(*ANSWER_SCHEMA.fieldNames())
        return answers.dropDuplicates(["response_id"])
    return fetch
