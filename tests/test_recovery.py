"""Tables after crashes, repairs and compactions, and refreshes of touched hours only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nimbus.functions.timeutil import utc_date
from nimbus.operators import merge, rollup, serving
from nimbus.operators.clean import clean_observations
from nimbus.operators.latest import latest_per_key
from nimbus.plans import jobs
from nimbus.plans import queries as q
from nimbus.plans import stateful as st
from nimbus.plans.catalog import Tables
from nimbus.plans.layers import GoldTable, SilverTable, TouchedHours
from nimbus.plans.repair import repair_job
from nimbus.schemas import GOLD_KEY
from nimbus.sources.serving_db import ServingTable
from nimbus.sources.tables import (
    ALL_KEYS_CONF,
    OPEN_FILES_CONF,
    SwapInterrupted,
    interrupted_swap,
    joined_where_it_lies,
    write_dates_side_by_side,
)
from nimbus.sources.workspace import new_run_dir
from nimbus.streaming.bronze import compact_bronze, in_log_order, read_bronze, run_bronze
from nimbus.streaming.runmode import AVAILABLE_NOW
from nimbus.streaming.silver import run_silver
from tests.fixtures import bronze, doc
from tests.helpers import spark_bag


def days(spark, temperature, of=(1, 2, 3), offset=0):
    texts = [doc(time=f"2026-03-{d:02}T{h:02}:00", temperature_2m=temperature) for d in of for h in range(6)]
    return clean_observations(bronze(spark, texts, offsets=list(range(offset, offset + len(texts)))))


@pytest.mark.parametrize("first_write", [True, False])
def test_a_broken_swap_loses_no_row_and_is_finished_by_the_next_write(spark, first_write):
    silver = SilverTable(spark, f"{new_run_dir(spark, 'test-crash')}/silver")
    before, after = days(spark, 1.0), days(spark, 2.0, (2, 3, 4), 100)
    if not first_write:
        silver.upsert_batch(before)
    expect = after if first_write else merge.merge_newer_wins(latest_per_key(before), latest_per_key(after))
    with interrupted_swap(silver.path), pytest.raises(SwapInterrupted):
        silver.upsert_batch(after)
    restarted = SilverTable(spark, silver.path)
    # The files themselves are incomplete; the table is not.
    assert spark.read.parquet(silver.path).count() < expect.count()
    assert spark_bag(restarted.read()) == spark_bag(expect.select(*restarted.read().columns))
    assert not restarted.upsert_batch(after)  # a replayed batch has nothing to add
    assert spark_bag(spark.read.parquet(silver.path).drop("part_date")) == spark_bag(restarted.read()) == spark_bag(expect.select(*restarted.read().columns))


def test_a_stream_batch_whose_swap_was_cut_off_is_not_merged_again(spark):
    silver = SilverTable(spark, f"{new_run_dir(spark, 'test-named-batch')}/silver")
    silver.upsert_batch(days(spark, 1.0), "stream-0")
    with interrupted_swap(silver.path), pytest.raises(SwapInterrupted):
        silver.upsert_batch(days(spark, 2.0, (3, 4), 100), "stream-1")
    unreadable = days(spark, 2.0, (3, 4), 100).withColumn("topic", F.raise_error(F.lit("read again")).cast("string"))
    assert SilverTable(spark, silver.path).upsert_batch(unreadable, "stream-1")
    expect = merge.merge_newer_wins(latest_per_key(days(spark, 1.0)), latest_per_key(days(spark, 2.0, (3, 4), 100)))
    assert spark_bag(spark.read.parquet(silver.path).drop("part_date")) == spark_bag(expect)
    # Another batch is merged as ever, also right after such a crash.
    with interrupted_swap(silver.path), pytest.raises(SwapInterrupted):
        silver.upsert_batch(days(spark, 3.0, (4,), 200), "stream-2")
    silver.upsert_batch(days(spark, 4.0, (5,), 300), "stream-3")
    assert silver.read().where("temperature_2m = 3").count() == silver.read().where("temperature_2m = 4").count() == 6


def test_a_whole_rollup_is_compared_with_gold_where_it_lies(spark, capsys):
    stored = rollup.hourly_rollup(days(spark, 1.0), q.DEFAULT_AS_OF)
    gold = GoldTable(spark, f"{new_run_dir(spark, 'test-whole')}/gold")
    gold.create_from(stored.union(stored.where("hour < timestamp'2026-03-02 00:00:00Z'")))  # some keys twice
    source, before = days(spark, 2.0, (1, 4)), spark.conf.get(ALL_KEYS_CONF)
    fresh = rollup.hourly_rollup(source, q.DEFAULT_AS_OF, dealt_by=["hour"])
    with joined_where_it_lies(spark):
        merge.gold_changes(gold.read().hint("merge"), fresh).explain()
    assert capsys.readouterr().out.count("Exchange") == 2 and spark.conf.get(ALL_KEYS_CONF) == before
    expect = merge.merge_changed_only(gold.read(), fresh).localCheckpoint()
    assert gold.refresh(source, q.DEFAULT_AS_OF) and spark_bag(gold.read()) == spark_bag(expect)
    assert not gold.refresh(source, q.DEFAULT_AS_OF)


def test_finding_what_an_upsert_changes_joins_keys_once(spark, capsys):
    stored, source = days(spark, 1.0), latest_per_key(days(spark, 2.0, (3, 4), 100).union(days(spark, 0.0, (1,))))
    changed = merge.silver_changes(stored, source)
    changed.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert spark_bag(changed) == spark_bag(source.where("temperature_2m = 2").select(*changed.columns))


def test_finding_what_an_upsert_changes_collects_no_keys_in_memory(spark, capsys):
    stored, source = days(spark, 1.0), latest_per_key(days(spark, 2.0, (3, 4), 100))
    changed = merge.silver_changes(stored.union(stored), source)
    changed.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert spark_bag(changed.distinct()) == spark_bag(source.select(*changed.columns))


def test_stored_rows_are_never_held_whole_in_memory_to_find_changes(spark, capsys):
    silver = SilverTable(spark, f"{new_run_dir(spark, 'test-lookup')}/silver")
    silver.create_from(days(spark, 1.0))  # small files, which need not mean few rows
    source = latest_per_key(days(spark, 2.0, (3, 4), 100))
    for found in (merge.silver_changes(silver.read(), source), merge.merge_decisions(silver.read(), source)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_batches_added_in_a_row_count_at_once_and_rewrite_no_date(spark):
    silver = SilverTable(spark, f"{new_run_dir(spark, 'test-batches')}/silver")
    expect = latest_per_key(days(spark, 1.0, range(1, 29)))
    silver.upsert_batch(expect)
    files = set(spark.read.parquet(silver.path).inputFiles())
    for n, of in enumerate([(2, 9, 30), (9, 16), (2, 9, 30)], 1):
        batch = days(spark, 1.0 + n, of, 1000 * n)
        silver.add_batch(batch)
        expect = merge.merge_newer_wins(expect, latest_per_key(batch))
        assert set(spark.read.parquet(silver.path).inputFiles()) == files
        assert spark_bag(SilverTable(spark, silver.path).read()) == spark_bag(expect)
    ninth = [dt.date(2026, 3, 8), dt.date(2026, 3, 9)]
    assert spark_bag(silver.read_dates(ninth)) == spark_bag(expect.where(utc_date(F.col("weather_time")).isin(ninth)))
    silver.add_batch(days(spark, 0.0, range(1, 29)))  # older than what is stored
    silver.settle()
    assert spark_bag(spark.read.parquet(silver.path).drop("part_date")) == spark_bag(expect) == spark_bag(silver.read())


def test_a_refresh_that_dies_in_every_table_ends_like_an_undisturbed_one(spark, small):
    assert spark_bag(st.refresh_after_crash(spark, small)) == spark_bag(st.end_to_end_refresh(spark, small))


def test_an_incremental_refresh_changes_touched_hours_only(spark, small):
    t = Tables(spark, small)
    touched = q.touched_hours(spark, small)
    fresh = rollup.hourly_rollup(q.merge_newer_wins(spark, small), q.DEFAULT_AS_OF).join(touched, GOLD_KEY, "left_semi")
    gold = merge.merge_changed_only(t.gold(), fresh).join(touched, GOLD_KEY, "left_semi")
    expect = serving.serving_upsert(serving.serving_form(gold), t.serving()).drop("written")
    assert spark_bag(st.incremental_refresh(spark, small)) == spark_bag(expect)


def test_touched_hours_wait_for_the_export_and_other_dates_are_not_read(spark, small, monkeypatch):
    run = new_run_dir(spark, "test-incremental")
    paths, sink = st._copies(spark, small, run)
    topic = st.FileTopic(f"{run}/topic")
    Tables(spark, small).feed().where("timestamp < timestamp'2026-03-03 00:00:00Z'").write.parquet(topic.path)
    read = []
    monkeypatch.setattr(SilverTable, "read_dates", lambda self, dates: read.append(dates) or super(SilverTable, self).read_dates(dates))

    def refresh():
        return jobs.refresh_all(spark, topic, paths, sink, q.DEFAULT_AS_OF, incremental=True)

    with monkeypatch.context() as broken:
        broken.setattr(type(sink), "export", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh()
    noted = TouchedHours(spark, paths.touched_hours).read()
    touched_dates = {str(r[0]) for r in noted.select(F.to_date(F.from_utc_timestamp("hour", "UTC"))).distinct().collect()}
    assert touched_dates and refresh() > 0 and TouchedHours(spark, paths.touched_hours).read().isEmpty()
    assert len(read) == 2 and read[0] == read[1] and len(read[0]) <= len(touched_dates) + 2 < 25
    files = set(spark.read.parquet(paths.gold).inputFiles())
    assert refresh() == 0 and len(read) == 2 and set(spark.read.parquet(paths.gold).inputFiles()) == files


def test_repair_removes_what_nothing_supports(spark, small):
    run, t = new_run_dir(spark, "test-repair"), Tables(spark, small)
    silver, gold, served = SilverTable(spark, f"{run}/silver"), GoldTable(spark, f"{run}/gold"), ServingTable(spark, f"{run}/serving")
    day = t.gold().orderBy("hour").first().hour
    # A day without any observation has to end up empty.
    kept = latest_per_key(t.observations()).where(F.col("weather_time") >= F.lit(day) + F.expr("interval 3 days"))
    silver.create_from(kept.union(kept.limit(5)).union(kept.withColumn("offset", F.col("offset") - 1).limit(9)))
    gold.create_from(t.gold())
    served.create_from(t.serving())
    report = {r.layer: (r.removed, r.rewritten) for r in repair_job(spark, silver, gold, served, f"{run}/audit", q.DEFAULT_AS_OF).collect()}
    fresh = rollup.hourly_rollup(kept, q.DEFAULT_AS_OF)
    expect = merge.with_gold_change(t.gold(), fresh)
    supported = expect.where("change <> 'target_only'").drop("change")
    assert spark_bag(silver.read()) == spark_bag(kept) and report["silver"] == (14, 0)
    assert spark_bag(gold.read()) == spark_bag(supported)
    assert report["gold"] == tuple(expect.where(c).count() for c in ("change = 'target_only'", "change IN ('insert', 'update')"))
    final = merge.with_gold_change(t.serving(), serving.serving_form(supported)).where("change <> 'target_only'").drop("change")
    assert spark_bag(served.read()) == spark_bag(final) and served.read().count() == fresh.count()
    assert spark.read.parquet(f"{run}/audit/gold").count() == report["gold"][0] > 0
    again = repair_job(spark, silver, gold, served, f"{run}/audit-2", "2027-01-01 00:00:00+00:00")
    assert {(r.removed, r.rewritten) for r in again.collect()} == {(0, 0)}


def test_a_large_feed_arrives_in_few_batches_of_many_files(spark, small):
    run, feed = new_run_dir(spark, "test-topic"), Tables(spark, small).feed()
    topic = st.topic_in_parts(spark, small, run, 3, file_bytes=5000)
    rows = topic.read_batch(spark)
    per_file = [r[0] for r in rows.groupBy(F.input_file_name()).count().select("count").collect()]
    assert spark_bag(rows) == spark_bag(feed.select(*rows.columns))
    assert len(per_file) > 3 and max(per_file) < feed.count() / 3 and len(per_file) <= 3 * topic.max_files_per_trigger


def test_bronze_writes_keep_dates_open_instead_of_sorting(spark, small):
    spark.conf.unset(OPEN_FILES_CONF)
    run = new_run_dir(spark, "test-open-files")
    run_bronze(spark, st.feed_topic(small), f"{run}/bronze", f"{run}/checkpoint", AVAILABLE_NOW)
    assert int(spark.conf.get(OPEN_FILES_CONF)) > 1
    assert read_bronze(spark, f"{run}/bronze").count() == Tables(spark, small).feed().count()
    spark.conf.set(OPEN_FILES_CONF, "7")
    write_dates_side_by_side(spark)
    assert spark.conf.get(OPEN_FILES_CONF) == "7"
    spark.conf.unset(OPEN_FILES_CONF)


def test_compaction_sorts_no_whole_file(spark, small, capsys):
    parts = in_log_order(Tables(spark, small).bronze(), 2)
    parts.explain()
    assert "Sort" not in capsys.readouterr().out
    part_days = parts.select(F.spark_partition_id().alias("part"), utc_date(F.col("kafka_timestamp")).alias("day"))
    spans = part_days.groupBy("part").agg(F.min("day"), F.max("day")).orderBy("part").collect()
    assert len(spans) == 2 and (spans[0][2] <= spans[1][1] or spans[1][2] <= spans[0][1])


def test_compaction_keeps_every_record_and_running_streams(spark, small):
    run = new_run_dir(spark, "test-compaction")
    topic, path = st.topic_in_parts(spark, small, run, 5), f"{run}/bronze"
    bronze_stream = lambda: run_bronze(spark, topic, path, f"{run}/checkpoints/bronze", AVAILABLE_NOW)
    silver_stream = lambda: run_silver(spark, path, f"{run}/silver", f"{run}/checkpoints/silver", AVAILABLE_NOW)
    bronze_stream()
    silver_stream()
    before, small_files = spark_bag(read_bronze(spark, path)), len(read_bronze(spark, path).inputFiles())
    os.makedirs(f"{path}/_compacted/cut-off/rows")  # an earlier compaction that died
    assert compact_bronze(spark, path) == small_files
    assert spark_bag(read_bronze(spark, path)) == before and len(read_bronze(spark, path).inputFiles()) < small_files
    assert compact_bronze(spark, path) == 0
    silver_files = spark.read.parquet(f"{run}/silver").inputFiles()
    silver_stream()  # nothing new to read
    assert spark.read.parquet(f"{run}/silver").inputFiles() == silver_files
    topic.publish(Tables(spark, small).feed().limit(40).repartition(3))
    bronze_stream()
    assert read_bronze(spark, path).count() == sum(before.values()) + 40
    assert compact_bronze(spark, path, file_bytes=1000) > 1 and read_bronze(spark, path).count() == sum(before.values()) + 40
