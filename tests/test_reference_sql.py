"""Each query against the DuckDB statement beside its code, over the same tables."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from nimbus.operators import audit, envelope, merge, responses, rollup, serving
from nimbus.plans import queries as q
from nimbus.plans import stateful as st
from nimbus.schemas import GOLD_METRICS
from tests.helpers import comparable

TABLES = ["weather_feed", "observations", "gold_hourly", "serving_hourly", "locations", "api_responses"]

CASES = {
    "decode_envelope": (q.decode_envelope, envelope.DECODE_ENVELOPE_SQL),
    "hourly_rollup": (q.hourly_rollup, rollup.HOURLY_ROLLUP_SQL),
    "gold_bootstrap": (st.gold_bootstrap, rollup.HOURLY_ROLLUP_SQL),
    "merge_changed_only": (q.merge_changed_only, merge.MERGE_CHANGED_ONLY_SQL),
    "gold_refresh": (st.gold_refresh, merge.MERGE_CHANGED_ONLY_SQL),
    "gold_merge_actions": (q.gold_merge_actions, merge.GOLD_MERGE_ACTIONS_SQL),
    "metric_changes": (q.metric_changes, merge.METRIC_CHANGES_SQL),
    "layer_counts": (q.layer_counts, audit.LAYER_COUNTS_SQL),
    "duplicate_observation_keys": (q.duplicate_observation_keys, audit.DUPLICATE_KEYS_SQL),
    "silver_audit": (st.silver_audit, audit.SILVER_AUDIT_SQL),
    "silver_preview": (q.silver_preview, audit.SILVER_PREVIEW_SQL),
    "gold_preview": (q.gold_preview, audit.GOLD_PREVIEW_SQL),
    "stale_gold_rows": (q.stale_gold_rows, audit.STALE_GOLD_ROWS_SQL),
    "serving_contract": (q.serving_contract, audit.SERVING_CONTRACT_SQL),
    "staging_rows": (q.staging_rows, serving.STAGING_ROWS_SQL),
    "serving_change_set": (q.serving_change_set, serving.SERVING_CHANGE_SET_SQL),
    "serving_only_rows": (q.serving_only_rows, serving.SERVING_ONLY_ROWS_SQL),
    "serving_export": (st.serving_export, serving.SERVING_EXPORT_SQL),
    "serving_bootstrap": (st.serving_bootstrap, serving.SERVING_BOOTSTRAP_SQL),
    "fetch_requests": (q.fetch_requests, responses.FETCH_REQUESTS_SQL),
    "fetch_errors": (q.fetch_errors, responses.FETCH_ERRORS_SQL),
    "rejected_responses": (st.rejected_responses, responses.REJECTED_RESPONSES_SQL),
    "poll_and_publish": (st.poll_and_publish, responses.POLL_AND_PUBLISH_SQL),
}

# Queries whose outcome may flip where a recomputed mean is within 1e-12
# (relative) of the stored one; such keys are left out of the comparison.
MEAN_SENSITIVE = {"merge_changed_only", "gold_refresh", "gold_merge_actions", "metric_changes"}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def borderline_keys(con):
    near = " OR ".join(
        f"(t.{m} <> s.{m} AND abs(t.{m} - s.{m}) <= 1e-12 * greatest(abs(t.{m}), abs(s.{m})))"
        for m in GOLD_METRICS if m.startswith("avg"))
    sql = (f"WITH fresh AS ({rollup.HOURLY_ROLLUP_SQL}) SELECT t.hour, t.latitude, t.longitude "
           f"FROM gold_hourly t JOIN fresh s ON t.hour = s.hour AND t.latitude = s.latitude "
           f"AND t.longitude = s.longitude WHERE {near}")
    return {tuple(canon(v) for v in r) for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_matches_reference_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    query, sql = CASES[name]
    con = duck(folder)
    got_df = comparable(query(spark, folder))
    got = [tuple(canon(v) for v in r) for r in got_df.collect()]
    want = [tuple(canon(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(con.execute(sql).description) == len(got_df.columns)
    if name in MEAN_SENSITIVE:
        skip = borderline_keys(con)
        got = [r for r in got if r[:3] not in skip]
        want = [r for r in want if r[:3] not in skip]
    assert collections.Counter(got) == collections.Counter(want)


def test_late_arrivals_match_reference_sql(spark, odd):
    clean_rows = comparable(q.clean_observations(spark, odd)).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("clean_micros", clean_rows)
    con.execute("CREATE VIEW clean_observations AS SELECT * REPLACE ("
                "CAST(make_timestamp(weather_time) AS TIMESTAMPTZ) AS weather_time, "
                "CAST(make_timestamp(kafka_timestamp) AS TIMESTAMPTZ) AS kafka_timestamp) FROM clean_micros")
    want = collections.Counter(tuple(canon(v) for v in r) for r in con.execute(audit.LATE_ARRIVALS_SQL).fetchall())
    got = collections.Counter(tuple(canon(v) for v in r) for r in q.late_arrivals(spark, odd).collect())
    assert got == want
