import datetime as dt

import pytest
from pyspark.sql import functions as F

from nimbus.operators import clean, latest, merge
from nimbus.plans import queries as q
from nimbus.plans.catalog import Tables
from nimbus.schemas import SILVER_COLUMNS
from tests import bruteforce as bf
from tests.fixtures import bronze, doc
from tests.helpers import spark_bag

UTC = dt.timezone.utc


def at(h, m=0):
    return dt.datetime(2026, 9, 22, h, m, tzinfo=UTC)


def observations(spark, versions, temps=None):
    """Clean rows of one observation key, one per (log time, offset, partition)."""
    temps = temps or [float(i) for i in range(len(versions))]
    texts = [doc(temperature_2m=t) for t in temps]
    return clean.clean_observations(bronze(
        spark, texts, log_times=[v[0] for v in versions], offsets=[v[1] for v in versions],
        partitions=[v[2] if len(v) > 2 else 0 for v in versions]))


def test_later_log_time_beats_higher_offset(spark):
    rows = latest.latest_per_key(observations(spark, [(at(11), 9), (at(11, 5), 1)])).collect()
    assert [(r.offset, r.temperature_2m) for r in rows] == [(1, 1.0)]


def test_offset_then_partition_break_ties(spark):
    rows = latest.latest_per_key(observations(spark, [(at(11), 5, 3), (at(11), 6, 0)])).collect()
    assert rows[0].offset == 6
    rows = latest.latest_per_key(observations(spark, [(at(11), 5, 3), (at(11), 5, 4)])).collect()
    assert rows[0].partition == 4


def test_place_and_time_together_make_the_key(spark):
    texts = [doc(longitude=5.5, temperature_2m=1.0), doc(longitude=-5.5), doc(longitude=5.5, time="2026-03-14T09:00"),
             doc(longitude=5.5, temperature_2m=2.0)]
    rows = latest.latest_per_key(clean.clean_observations(bronze(spark, texts))).collect()
    assert sorted(r.offset for r in rows) == [1, 2, 3]


def test_offset_time_and_plain_time_name_one_key(spark):
    texts = [doc(time="2026-03-05T12:30"), doc(time="2026-03-05T11:30:00+00:00")]
    assert latest.latest_per_key(clean.clean_observations(bronze(spark, texts))).count() == 1


@pytest.mark.parametrize("source,replaced", [
    ((at(11, 5), 1), True), ((at(11), 6), True), ((at(11), 5, 1), True),
    ((at(11), 5), False), ((at(11), 4), False), ((at(10, 55), 9), False),
])
def test_newer_wins_only_when_strictly_newer(spark, source, replaced):
    target = observations(spark, [(at(11), 5)], temps=[1.0])
    src = observations(spark, [source], temps=[2.0])
    rows = merge.merge_newer_wins(target, src).collect()
    assert [r.temperature_2m for r in rows] == [2.0 if replaced else 1.0]


def test_insert_new_keys_and_keep_target_only_keys(spark):
    target = clean.clean_observations(bronze(spark, [doc(latitude=1.0)]))
    source = clean.clean_observations(bronze(spark, [doc(latitude=2.0)]))
    assert sorted(r.latitude for r in merge.merge_newer_wins(target, source).collect()) == [1.0, 2.0]
    assert [r.latitude for r in merge.insert_if_absent(target, source).collect()] == [2.0]


def test_each_target_row_of_a_repeated_key_is_judged_alone(spark):
    target = observations(spark, [(at(10), 1), (at(12), 1)], temps=[1.0, 3.0])
    source = observations(spark, [(at(11), 1)], temps=[2.0])
    assert sorted(r.temperature_2m for r in merge.merge_newer_wins(target, source).collect()) == [2.0, 3.0]
    assert merge.merge_decisions(target, source).first().action == "replace"


def test_upsert_laws(spark, medium):
    """Upserting twice changes nothing, and any split of the source gives the
    same result as one upsert."""
    t = Tables(spark, medium)
    target = t.observations()
    bronze_rows = t.bronze()
    source = latest.latest_per_key(clean.clean_observations(bronze_rows))
    once = merge.merge_newer_wins(target, source)
    assert spark_bag(merge.merge_newer_wins(once, source)) == spark_bag(once)
    first = bronze_rows.where(F.col("partition") % 2 == 0)
    second = bronze_rows.where(F.col("partition") % 2 == 1)
    step = target
    for part in (second, first):
        step = merge.merge_newer_wins(step, latest.latest_per_key(clean.clean_observations(part)))
    assert spark_bag(step) == spark_bag(once)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_versions_match_row_by_row_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    parsed = [bf.parse(r) for r in bf.read(folder, "weather_feed")]
    valid = [p for p in parsed if not bf.reasons(p)]
    winners = bf.latest(valid)
    as_rows = lambda rs: [[r[c] for c in bf.SILVER] for r in rs]
    assert spark_bag(q.latest_per_key(spark, folder)) == bf.bag(as_rows(winners))
    assert spark_bag(q.superseded_versions(spark, folder)) == bf.bag(as_rows(valid)) - bf.bag(as_rows(winners))
    target = bf.read(folder, "observations")
    assert spark_bag(q.merge_newer_wins(spark, folder)) == bf.bag(as_rows(bf.merge_newer_wins(target, winners)))
    held = {bf.key(r) for r in target}
    assert spark_bag(q.insert_if_absent(spark, folder)) == bf.bag(as_rows([w for w in winners if bf.key(w) not in held]))
    groups = {}
    for v in valid:
        groups.setdefault(bf.key(v), []).append(bf.version(v))
    expect = [(k[0], k[1], k[2], len(vs), len(set(vs))) for k, vs in groups.items() if len(vs) > 1]
    assert spark_bag(q.repeated_feed_keys(spark, folder)) == bf.bag(expect)


def test_merge_decisions_and_touched_hours(spark, odd):
    winners = bf.latest([p for p in (bf.parse(r) for r in bf.read(odd, "weather_feed")) if not bf.reasons(p)])
    by_key = {}
    for t in bf.read(odd, "observations"):
        by_key.setdefault(bf.key(t), []).append(t)
    decisions, hours = [], set()
    for w in winners:
        stored = by_key.get(bf.key(w), [])
        action = "insert" if not stored else ("replace" if any(bf.version(w) > bf.version(s) for s in stored) else "keep")
        decisions.append((w["latitude"], w["longitude"], w["weather_time"], action))
        if action != "keep":
            hours.add((bf.hour(w["weather_time"]), w["latitude"], w["longitude"]))
    assert spark_bag(q.merge_decisions(spark, odd)) == bf.bag(decisions)
    assert spark_bag(q.touched_hours(spark, odd)) == bf.bag(hours)


def test_result_columns_are_silver_columns(spark, small):
    assert q.insert_if_absent(spark, small).columns == SILVER_COLUMNS
    assert q.merge_newer_wins(spark, small).columns == SILVER_COLUMNS
