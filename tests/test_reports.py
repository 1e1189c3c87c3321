"""Reports and estimates against plain Python over the odd tables."""

from collections import Counter
from itertools import groupby

import pytest

from nimbus.operators import responses
from nimbus.plans import queries as q
from nimbus.plans.catalog import Tables
from tests import bruteforce as bf
from tests.helpers import spark_bag


def decided(spark, folder):
    """Each distinct response with whether it can be published."""
    rows = responses.publish_decision(Tables(spark, folder).responses()).collect()
    return sorted(rows, key=lambda r: (r.location_id, r.requested_at, r.response_id))


def test_outages_are_the_runs_of_failed_polls(spark, odd):
    expect = []
    for location, polls in groupby(decided(spark, odd), key=lambda r: r.location_id):
        runs = [(good, list(run)) for good, run in groupby(polls, key=lambda r: r.reason is None)]
        for (good, run), (_, later) in zip(runs, runs[1:] + [(None, [])]):
            if not good:
                expect.append((location, run[0].response_id, len(run), later[0].response_id if later else None))
    found = q.poll_outages(spark, odd).collect()
    by_id = {r.response_id: r for r in decided(spark, odd)}
    assert sorted((r.location_id, r.first_response_id, r.failed_polls) for r in found) == sorted(e[:3] for e in expect)
    ends = {e[1]: e[3] and by_id[e[3]].requested_at for e in expect}
    assert all(r.recovered_at == ends[r.first_response_id] for r in found)
    assert sum(r.failed_polls for r in found) == sum(r.reason is not None for r in by_id.values())


def points_of(spark, folder):
    """The registered locations that resolve to each point."""
    points, known = {}, {r["location_id"] for r in bf.read(folder, "locations")}
    for r in decided(spark, folder):
        if r.reason is None and r.location_id in known:
            parsed = bf.parse({"value": r.body.encode(), "topic": "", "partition": 0, "offset": 0, "timestamp": r.requested_at})
            if parsed["latitude"] is not None and parsed["longitude"] is not None:
                points.setdefault((parsed["latitude"], parsed["longitude"]), set()).add(r.location_id)
    return points


def test_shared_points_are_found(spark, medium):
    expect = [(*point, sorted(ids)) for point, ids in points_of(spark, medium).items() if len(ids) > 1]
    assert sorted(tuple(r) for r in q.duplicate_locations(spark, medium).collect()) == sorted(expect)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_daily_report_sums_up_each_local_day(spark, request, scale):
    folder = request.getfixturevalue(scale)
    days, expect = {}, []
    for r in bf.latest(bf.read(folder, "observations")):
        days.setdefault((r["weather_time"].astimezone(bf.TUNIS).date(), r["latitude"], r["longitude"]), []).append(r)
    names = {r["location_id"]: r["name"] for r in bf.read(folder, "locations")}
    points = points_of(spark, folder)
    for (day, *point), rows in days.items():
        codes = Counter(r["weather_code"] for r in rows if r["weather_code"] is not None)
        temperatures = [r["temperature_2m"] for r in rows]
        summary = (bf._min(temperatures), bf._max(temperatures), sum(temperatures) / len(rows), bf._max([r["wind_speed_10m"] for r in rows]),
                   max(codes, key=lambda c: (codes[c], c), default=None), len({r["weather_time"].astimezone(bf.TUNIS).hour for r in rows}))
        expect += [(day, *point, place, names.get(place), *summary) for place in points.get(tuple(point), [None])]
    assert spark_bag(q.daily_report(spark, folder)) == bf.bag(expect)


def test_distinct_times_are_estimated_closely(spark, medium):
    exact = {}
    for p in map(bf.parse, bf.read(medium, "weather_feed")):
        if not bf.reasons(p):
            exact.setdefault((p["latitude"], p["longitude"]), set()).add(p["weather_time"])
    found = {(r.latitude, r.longitude): r.approx_times for r in q.approx_distinct_keys(spark, medium).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= max(2, 0.05 * len(v)) for k, v in exact.items())


def test_gaps_and_gold_rows_fill_each_record(spark, small):
    hours = {}
    for r in bf.read(small, "gold_hourly"):
        hours.setdefault((r["latitude"], r["longitude"]), set()).add(r["hour"])
    last = max(max(h) for h in hours.values())
    missing = {}
    for r in q.coverage_gaps(spark, small).collect():
        missing[(r.latitude, r.longitude)] = missing.get((r.latitude, r.longitude), 0) + r.missing_hours
    for place, held in hours.items():
        assert len(held) + missing.get(place, 0) == (last - min(held)).total_seconds() / 3600 + 1
    assert spark_bag(q.temperature_anomalies(spark, small).select("hour", "latitude", "longitude")) == bf.bag(
        [(r["hour"], r["latitude"], r["longitude"]) for r in bf.read(small, "gold_hourly")])
