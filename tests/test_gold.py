import datetime as dt
import math

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from nimbus.functions.exact import exact_mean
from nimbus.functions.timeutil import hour_in_zone
from nimbus.operators import audit, clean, merge, rollup
from nimbus.plans import queries as q
from nimbus.schemas import GOLD_SCHEMA
from tests import bruteforce as bf
from tests.fixtures import bronze, doc
from tests.helpers import spark_bag

UTC = dt.timezone.utc
AS_OF = "2026-09-23 00:00:00+00:00"
LATER = "2026-09-24 00:00:00+00:00"


def silver(spark, readings):
    texts = [doc(time=t, temperature_2m=temp, relative_humidity_2m=h, wind_speed_10m=w) for t, temp, h, w in readings]
    return clean.clean_observations(bronze(spark, texts))


def test_hours_are_cut_at_the_full_hour_and_summed_up(spark):
    s = silver(spark, [("2026-03-14T05:59", -3.5, 91, 0.0), ("2026-03-14T06:00", -2.0, 90, 7.5), ("2026-03-14T06:15", 1.0, 70, 0.5),
                       ("2026-03-14T06:59:59", 2.5, 80, 1.0)])
    got = {r.h: r for r in rollup.hourly_rollup(s, AS_OF).withColumn("h", F.unix_micros("hour")).collect()}
    before, hour = [round(dt.datetime(2026, 3, 14, h, tzinfo=UTC).timestamp() * 1e6) for h in (4, 5)]
    assert set(got) == {before, hour} and got[before].observation_count == 1
    r = got[hour]
    assert (r.min_temperature, r.avg_temperature, r.max_temperature) == (-2.0, 0.5, 2.5)
    assert (r.avg_humidity, r.avg_wind_speed, r.max_wind_speed, r.observation_count) == (80.0, 3.0, 7.5, 3)


def test_the_hour_that_clocks_repeat_stays_two_hours(spark):
    # Clocks in Paris go back from 03:00 to 02:00 at 01:00 UTC on 25 October.
    texts = [doc(time=f"2026-10-25T{h}:30:00+00:00") for h in ("00", "01")]
    fresh = rollup.hourly_rollup(clean.clean_observations(bronze(spark, texts)), AS_OF, "Europe/Paris")
    assert fresh.count() == 2
    broken = {r.rule: r.violations for r in audit.serving_contract(fresh, "Europe/Paris").collect()}
    assert broken["duplicate_key"] == 1


def test_nan_ranks_above_every_number(spark):
    s = silver(spark, [("2026-09-22T12:15", 10.0, 40, math.nan), ("2026-09-22T12:30", 11.0, 40, 3.0)])
    r = rollup.hourly_rollup(s, AS_OF).first()
    assert math.isnan(r.avg_wind_speed) and math.isnan(r.max_wind_speed)


def test_hour_cut_follows_the_zone_wall_clock(spark):
    ts = dt.datetime(2026, 3, 5, 12, 10, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    got = df.select(F.unix_micros(hour_in_zone(F.col("ts"), "Asia/Kolkata")).alias("h"),
                    F.unix_micros(hour_in_zone(F.col("ts"), "Africa/Tunis")).alias("t")).first()
    assert got.h == round(dt.datetime(2026, 3, 5, 11, 30, tzinfo=UTC).timestamp() * 1e6)
    assert got.t == round(dt.datetime(2026, 3, 5, 12, 0, tzinfo=UTC).timestamp() * 1e6)


def gold_row(hour, **metrics):
    base = dict(hour=hour, latitude=1.0, longitude=2.0, avg_temperature=1.0, min_temperature=0.5,
                max_temperature=1.5, avg_humidity=50.0, avg_wind_speed=None, max_wind_speed=None,
                observation_count=2, updated_at=dt.datetime(2026, 1, 1, tzinfo=UTC))
    base.update(metrics)
    return Row(**base)


def test_changed_only_keeps_stamp_of_unchanged_rows(spark):
    h1, h2, h3 = (dt.datetime(2026, 3, 1, h, tzinfo=UTC) for h in (1, 2, 3))
    target = spark.createDataFrame([gold_row(h1), gold_row(h2), gold_row(h3)], GOLD_SCHEMA)
    stamp = dt.datetime(2026, 9, 1, tzinfo=UTC)
    source = spark.createDataFrame([gold_row(h1, updated_at=stamp), gold_row(h2, avg_wind_speed=3.0, updated_at=stamp),
                                    gold_row(dt.datetime(2026, 3, 1, 4, tzinfo=UTC), updated_at=stamp)], GOLD_SCHEMA)
    actions = sorted(r.action for r in merge.gold_merge_actions(target, source).collect())
    assert actions == ["insert", "target_only", "unchanged", "update"]
    merged = merge.merge_changed_only(target, source)
    stamps = {r.h: r.u for r in merged.select(F.unix_micros("hour").alias("h"), F.unix_micros("updated_at").alias("u")).collect()}
    micros = lambda d: round(d.timestamp() * 1e6)
    assert stamps[micros(h1)] == micros(dt.datetime(2026, 1, 1, tzinfo=UTC))
    assert stamps[micros(h2)] == micros(stamp)
    assert stamps[micros(h3)] == micros(dt.datetime(2026, 1, 1, tzinfo=UTC))
    assert len(stamps) == 4


def test_rerun_with_later_stamp_changes_nothing(spark, small):
    once = q.merge_changed_only(spark, small, as_of=AS_OF)
    again = merge.merge_changed_only(once, rollup.hourly_rollup(spark.read.parquet(f"{small}/observations.parquet"), LATER))
    assert spark_bag(again) == spark_bag(once)


def test_rollup_from_feed_matches_row_by_row_model(spark, odd):
    winners = bf.latest([p for p in (bf.parse(r) for r in bf.read(odd, "weather_feed")) if not bf.reasons(p)])
    expect = [(k[0], k[1], k[2], *v) for k, v in bf.rollup(winners).items()]
    assert spark_bag(q.hourly_stats_from_feed(spark, odd).drop("updated_at")) == bf.bag(expect)


def test_gated_rollup_lets_an_older_passing_version_win(spark):
    texts = [doc(temperature_2m=1.0), doc(temperature_2m=9.0, weather_code=...)]
    b = bronze(spark, texts, offsets=[1, 2])
    from nimbus.operators import gate, latest
    rows = rollup.hourly_rollup(latest.latest_per_key(gate.gated_observations(b)), AS_OF).collect()
    assert [r.avg_temperature for r in rows] == [1.0]
    ungated = rollup.hourly_rollup(latest.latest_per_key(clean.clean_observations(b)), AS_OF).collect()
    assert [r.avg_temperature for r in ungated] == [9.0]


def test_late_arrivals_match_row_by_row_model(spark, odd):
    valid = [p for p in (bf.parse(r) for r in bf.read(odd, "weather_feed")) if not bf.reasons(p)]
    groups = {}
    for p in valid:
        k = (p["latitude"], p["longitude"], p["kafka_timestamp"].astimezone(UTC).date())
        lag = p["kafka_timestamp"] - p["weather_time"]
        g = groups.setdefault(k, [0, 0, 0, 0])
        g[0] += 1
        for i, d in enumerate((1, 3, 7)):
            g[i + 1] += lag > dt.timedelta(days=d)
    assert spark_bag(q.late_arrivals(spark, odd)) == bf.bag([(*k, *v) for k, v in groups.items()])


def test_feed_freshness_matches_row_by_row_model(spark, odd):
    valid = [p for p in (bf.parse(r) for r in bf.read(odd, "weather_feed")) if not bf.reasons(p)]
    held = {}
    for o in bf.read(odd, "observations"):
        k = (o["latitude"], o["longitude"])
        held[k] = max(held.get(k, o["weather_time"]), o["weather_time"])
    fed = {}
    for p in valid:
        k = (p["latitude"], p["longitude"])
        t, lt = fed.get(k, (p["weather_time"], p["kafka_timestamp"]))
        fed[k] = (max(t, p["weather_time"]), max(lt, p["kafka_timestamp"]))
    expect = [(*k, held.get(k), *(fed.get(k) or (None, None))) for k in set(held) | set(fed)]
    assert spark_bag(q.feed_freshness(spark, odd)) == bf.bag(expect)


def test_gated_paths_match_row_by_row_model(spark, odd):
    feed = bf.read(odd, "weather_feed")
    parsed = [(bf.gate(r["value"]), bf.parse(r)) for r in feed]
    matrix = {}
    for passed, p in parsed:
        k = (passed, not bf.reasons(p))
        matrix[k] = matrix.get(k, 0) + 1
    assert spark_bag(q.gate_filter_matrix(spark, odd)) == bf.bag([(*k, n) for k, n in matrix.items()])
    winners = bf.latest([p for passed, p in parsed if passed and not bf.reasons(p)])
    expect = [(k[0], k[1], k[2], *v) for k, v in bf.rollup(winners).items()]
    assert spark_bag(q.gated_hourly_stats(spark, odd).drop("updated_at")) == bf.bag(expect)


def test_no_order_of_the_rows_changes_a_bit_of_a_mean(spark):
    random = np.random.default_rng(1)
    values = [*random.normal(10, 30, 3000), *random.normal(0, 1e-9, 100), 999_999.9, -0.1, None]
    rows = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    found = {rows.orderBy(F.xxhash64("x", F.lit(n))).repartition(n).agg(exact_mean(F.col("x"))).first()[0] for n in range(1, 8)}
    true = math.fsum(v for v in values if v is not None) / (len(values) - 1)
    assert len(found) == 1 and math.isclose(found.pop(), true, rel_tol=1e-15)
    odd = spark.createDataFrame([(1, 1.0), (1, math.inf), (2, math.inf), (2, -math.inf), (3, math.nan), (3, 1.0), (4, None), (5, 3e300), (5, 1e300)], "k int, x double")
    got = {r.k: r.m for r in odd.groupBy("k").agg(exact_mean(F.col("x")).alias("m")).collect()}
    assert got[1] == math.inf and math.isnan(got[2]) and math.isnan(got[3]) and got[4] is None and got[5] == 2e300


def test_a_mean_that_differs_in_its_last_bits_is_no_change(spark):
    hour = dt.datetime(2026, 3, 1, 1, tzinfo=UTC)
    target = spark.createDataFrame([gold_row(hour, avg_temperature=0.3)], GOLD_SCHEMA)
    for mean, change in [(0.1 + 0.2, "unchanged"), (0.3000001, "update"), (math.nan, "update")]:
        source = spark.createDataFrame([gold_row(hour, avg_temperature=mean)], GOLD_SCHEMA)
        assert merge.gold_merge_actions(target, source).first().action == change
