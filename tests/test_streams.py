import pytest
from pyspark.sql import functions as F

from nimbus.operators import clean, latest, merge
from nimbus.plans import queries as q
from nimbus.plans import stateful as st
from nimbus.plans.catalog import Tables
from nimbus.plans.layers import SilverTable
from nimbus.sources.tables import table_bytes
from nimbus.sources.topic import FileTopic
from nimbus.sources.workspace import new_run_dir
from nimbus.streaming import silver as silver_stream
from nimbus.streaming.bronze import read_bronze, run_bronze
from nimbus.streaming.runmode import AVAILABLE_NOW, check_run_mode
from nimbus.streaming.silver import run_silver
from tests.fixtures import bronze, doc
from tests.helpers import spark_bag


def test_unknown_run_mode_fails_before_reading(spark):
    with pytest.raises(ValueError):
        check_run_mode("sometimes")
    with pytest.raises(ValueError):
        run_bronze(spark, FileTopic("/nonexistent/topic"), "/nonexistent/b", "/nonexistent/c", "once")


def land(feed, path, parts):
    feed.repartitionByRange(parts, "partition").write.mode("append").parquet(path)


def test_bronze_restart_reads_only_new_records(spark, small):
    run = new_run_dir(spark, "test-bronze")
    feed = Tables(spark, small).feed()
    first, later = feed.where(F.col("partition") < 6), feed.where(F.col("partition") >= 6)
    topic = FileTopic(f"{run}/topic", max_files_per_trigger=2)
    land(first, topic.path, 3)
    run_bronze(spark, topic, f"{run}/bronze", f"{run}/cp", AVAILABLE_NOW)
    assert read_bronze(spark, f"{run}/bronze").count() == first.count()
    land(later, topic.path, 3)
    run_bronze(spark, topic, f"{run}/bronze", f"{run}/cp", AVAILABLE_NOW)
    assert spark_bag(read_bronze(spark, f"{run}/bronze")) == spark_bag(q.decode_envelope(spark, small))


def test_silver_stream_equals_one_batch_upsert_and_replay_changes_nothing(spark, small):
    run = new_run_dir(spark, "test-silver")
    topic = FileTopic(f"{run}/topic")
    land(Tables(spark, small).feed(), topic.path, 6)
    run_bronze(spark, topic, f"{run}/bronze", f"{run}/cpb", AVAILABLE_NOW)
    silver = SilverTable(spark, f"{run}/silver")
    silver.create_from(Tables(spark, small).observations())
    finished = run_silver(spark, f"{run}/bronze", silver.path, f"{run}/cps", "continuous",
                          max_bytes_per_trigger=400_000, stop_after_batches=2)
    assert finished is False
    run_silver(spark, f"{run}/bronze", silver.path, f"{run}/cps", AVAILABLE_NOW, max_bytes_per_trigger=400_000)
    expect = spark_bag(q.merge_newer_wins(spark, small))
    assert spark_bag(silver.read()) == expect
    run_silver(spark, f"{run}/bronze", silver.path, f"{run}/replay", AVAILABLE_NOW)
    assert spark_bag(silver.read()) == expect


def test_empty_batch_creates_no_table(spark):
    run = new_run_dir(spark, "test-empty")
    silver = SilverTable(spark, f"{run}/silver")
    assert silver.upsert_batch(clean.clean_observations(bronze(spark, ["{bad", doc(temperature_2m=None)]))) is False
    assert not silver.exists()
    assert silver.read().count() == 0


def test_valid_message_survives_a_newer_invalid_one(spark):
    run = new_run_dir(spark, "test-invalid")
    silver = SilverTable(spark, f"{run}/silver")
    silver.upsert_batch(clean.clean_observations(bronze(spark, [doc(temperature_2m=5.0)], offsets=[1])))
    silver.upsert_batch(clean.clean_observations(bronze(spark, [doc(temperature_2m=None)], offsets=[2])))
    assert [r.temperature_2m for r in silver.read().collect()] == [5.0]


def test_late_message_corrects_an_old_observation(spark):
    run = new_run_dir(spark, "test-late")
    silver = SilverTable(spark, f"{run}/silver")
    silver.upsert_batch(clean.clean_observations(bronze(spark, [doc(temperature_2m=5.0, time="2026-01-01T00:15")], offsets=[1])))
    silver.upsert_batch(clean.clean_observations(bronze(spark, [doc(temperature_2m=6.0, time="2026-01-01T00:15")], offsets=[2])))
    assert [r.temperature_2m for r in silver.read().collect()] == [6.0]


def test_day_batches_equal_one_batch(spark, small):
    from nimbus.plans import stateful as st
    assert spark_bag(st.silver_incremental_batches(spark, small)) == spark_bag(q.merge_newer_wins(spark, small))


def test_partitions_are_pruned_at_the_scan(spark, small):
    run = new_run_dir(spark, "test-prune")
    silver = SilverTable(spark, f"{run}/silver")
    src = latest.latest_per_key(clean.clean_observations(Tables(spark, small).bronze()))
    silver.upsert_batch(src)
    import datetime as dt
    plan = silver.read_dates([dt.date(2026, 3, 5)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_date" in plan
    assert merge.insert_if_absent(silver.read(), src).count() == 0


def test_a_task_of_the_silver_stream_reads_a_bounded_part_of_bronze(spark, small, monkeypatch):
    run = new_run_dir(spark, "test-splits")
    bronze = st._ingest(spark, small, run)
    tasks, before = [], spark.conf.get(silver_stream.SPLIT_CONF)
    monkeypatch.setattr(silver_stream, "BRONZE_SPLIT", "4k")
    monkeypatch.setattr(silver_stream.SilverTable, "upsert_batch", lambda self, batch, name: tasks.append(batch.rdd.getNumPartitions()))
    silver_stream.run_silver(spark, bronze, f"{run}/silver", f"{run}/checkpoints/silver", AVAILABLE_NOW)
    assert sum(tasks) >= table_bytes(spark, bronze) / 4096 > 4
    assert spark.conf.get(silver_stream.SPLIT_CONF) == before
