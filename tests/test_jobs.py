"""Table and stream jobs equal the batch operators they are built from."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from nimbus.operators import merge, rollup, serving
from nimbus.plans import queries as q
from nimbus.plans import stateful as st
from nimbus.operators.clean import clean_observations
from nimbus.plans.catalog import Tables
from nimbus.plans.jobs import audit_job
from nimbus.plans.layers import GoldTable, SilverTable
from nimbus.sources.workspace import checkpoint_root, new_run_dir
from tests.fixtures import bronze, doc
from tests.helpers import spark_bag


def test_refresh_jobs_equal_their_batch_definitions(spark, small):
    t = Tables(spark, small)
    silver_after = q.merge_newer_wins(spark, small)
    fresh = rollup.hourly_rollup(silver_after, q.DEFAULT_AS_OF)
    assert spark_bag(st.late_corrections(spark, small)) == spark_bag(merge.gold_changes(t.gold(), fresh))
    touched = q.touched_hours(spark, small)
    only_touched = fresh.join(touched, ["hour", "latitude", "longitude"], "left_semi")
    assert spark_bag(st.gold_incremental_refresh(spark, small)) == spark_bag(
        merge.merge_changed_only(t.gold(), only_touched))
    new_gold = merge.merge_changed_only(t.gold(), fresh)
    expect = serving.serving_upsert(serving.serving_form(new_gold), t.serving()).drop("written")
    assert spark_bag(st.end_to_end_refresh(spark, small)) == spark_bag(expect)


def test_bootstraps_equal_their_batch_definitions(spark, small):
    assert spark_bag(st.silver_bootstrap(spark, small)) == spark_bag(q.latest_per_key(spark, small))
    assert spark_bag(st.bronze_ingest(spark, small)) == spark_bag(q.decode_envelope(spark, small))
    for name in ["silver_refresh", "silver_resume", "silver_replay"]:
        assert spark_bag(getattr(st, name)(spark, small)) == spark_bag(q.merge_newer_wins(spark, small)), name


def test_published_answers_stream_into_bronze(spark, small):
    from nimbus.sources.topic import FileTopic
    from nimbus.streaming.bronze import read_bronze, run_bronze
    from nimbus.streaming.runmode import AVAILABLE_NOW
    run = new_run_dir(spark, "test-publish")
    topic = FileTopic(f"{run}/topic")
    accepted = st.poll_and_publish(spark, small, topic=topic)
    run_bronze(spark, topic, f"{run}/bronze", f"{run}/cp", AVAILABLE_NOW)
    bronze = read_bronze(spark, f"{run}/bronze")
    assert bronze.count() == accepted.count() > 0
    assert spark_bag(bronze.select("raw_json")) == spark_bag(accepted.select("value"))
    assert bronze.where("kafka_key IS NOT NULL").count() == 0


def files(spark, path):
    return set(spark.read.parquet(path).inputFiles())


def test_upserts_without_changes_replace_no_file(spark, small):
    run = new_run_dir(spark, "test-rerun")
    t = Tables(spark, small)
    silver, gold = SilverTable(spark, f"{run}/silver"), GoldTable(spark, f"{run}/gold")
    clean = q.clean_observations(spark, small)
    assert silver.upsert_batch(clean) and gold.refresh(t.observations(), q.DEFAULT_AS_OF)
    before = files(spark, silver.path), files(spark, gold.path)
    assert not silver.upsert_batch(clean)
    assert not gold.refresh(t.observations(), "2026-06-01 00:00:00+00:00")
    assert (files(spark, silver.path), files(spark, gold.path)) == before


def test_an_upsert_leaves_other_dates_alone(spark):
    run = new_run_dir(spark, "test-dates")
    silver = SilverTable(spark, f"{run}/silver")
    silver.upsert_batch(clean_observations(bronze(spark, [doc(time=f"2026-03-{d:02}T12:00") for d in (1, 2, 3)])))
    before = files(spark, silver.path)
    silver.upsert_batch(clean_observations(bronze(spark, [doc(time="2026-03-02T12:00", temperature_2m=1.0)], offsets=[9])))
    kept = before & files(spark, silver.path)
    assert len(before) == 3 and sorted(f.split("part_date=")[1][:10] for f in kept) == ["2026-03-01", "2026-03-03"]


@pytest.mark.parametrize("days", [0, 1])
def test_a_short_feed_can_be_stopped_and_resumed(spark, small, days):
    folder = new_run_dir(spark, "test-short")
    t = Tables(spark, small)
    t.read(t.FEED).where(f"timestamp < timestamp'2026-03-01 00:00:00Z' + interval {days} day").write.parquet(t.path(t.FEED).replace(small, folder))
    t.observations().write.parquet(t.path(t.OBSERVATIONS).replace(small, folder))
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(st.silver_resume, spark, folder).result(timeout=120)
    assert spark_bag(result) == spark_bag(q.merge_newer_wins(spark, folder))


def test_a_resumed_stream_goes_on_after_a_committed_batch(spark, small, monkeypatch):
    committed = []

    def run(spark, bronze, silver, checkpoint, *options):
        st_run(spark, bronze, silver, checkpoint, *options)
        committed.append(sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits")))

    st_run = st.run_silver
    monkeypatch.setattr(st, "run_silver", run)
    assert spark_bag(st.silver_resume(spark, small)) == spark_bag(q.merge_newer_wins(spark, small))
    assert committed[0] == 1 and committed[1] > 2


def test_the_audit_writes_all_duplicated_keys_and_prints_a_few(spark, capsys):
    silver = clean_observations(bronze(spark, [doc(time=f"2026-03-01T{h:02}:{m}") for h in range(24) for m in (10, 40)] * 2))
    counts = {r.metric: r.amount for r in audit_job(spark, silver, silver).collect()}
    printed = capsys.readouterr().out
    keys = spark.read.parquet(re.search(r"all in (\S+),", printed)[1])
    assert counts["duplicate_keys"] == keys.where("row_count = 2").count() == keys.count() == 48
    assert len(printed.splitlines()) < 80


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class conf:
            get = staticmethod(lambda key, default=None: "spark://host:7077" if key == "spark.master" else default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Cluster)
