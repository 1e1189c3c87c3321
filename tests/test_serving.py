import datetime as dt

import pytest
from pyspark.sql import functions as F

from nimbus.operators import audit, serving
from nimbus.plans import queries as q
from nimbus.plans import stateful as st
from nimbus.schemas import GOLD_SCHEMA
from nimbus.sources.serving_db import JdbcServingSink, ServingContractError, TableServingSink, serving_table_ddl, serving_upsert_sql
from nimbus.sources.workspace import new_run_dir
from tests.helpers import spark_bag

UTC = dt.timezone.utc


def gold(spark, hours, zone_rows=None):
    rows = [(h, 1.0, 2.0, 1.0, 1.0, 1.0, 50.0, 2.0, 3.0, 1, dt.datetime(2026, 3, 6, tzinfo=UTC)) for h in hours]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_staging_hour_is_local_wall_clock_text(spark):
    g = gold(spark, [dt.datetime(2026, 3, 5, 13, tzinfo=UTC)])
    assert serving.staging_rows(g).first().hour == "2026-03-05 14:00:00"
    assert str(serving.serving_form(g).first().hour) == "2026-03-05 14:00:00"


def test_contract_catches_hours_that_share_a_wall_clock_text(spark):
    # When clocks go back, two UTC hours show the same local hour.
    g = gold(spark, [dt.datetime(2026, 10, 25, 0, tzinfo=UTC), dt.datetime(2026, 10, 25, 1, tzinfo=UTC)])
    rules = {r.rule: r.violations for r in audit.serving_contract(g, "Europe/Paris").collect()}
    assert rules["duplicate_key"] == 1
    assert [rules[f"null_{c}"] for c in ["hour", "latitude", "longitude", "observation_count", "updated_at"]] == [0] * 5


def test_export_twice_affects_nothing_the_second_time(spark, small):
    run = new_run_dir(spark, "test-serving")
    sink = TableServingSink(f"{run}/serving", f"{run}/staging")
    g = spark.read.parquet(f"{small}/gold_hourly.parquet")
    sink.create_from(spark.read.parquet(f"{small}/serving_hourly.parquet"))
    first = sink.export(spark, g)
    assert first == serving.serving_change_set(serving.serving_form(g), spark.read.parquet(f"{small}/serving_hourly.parquet")).count()
    assert first > 0
    assert sink.export(spark, g) == 0
    staged = spark.read.parquet(sink.staging_path)
    assert staged.count() == g.count() and dict(staged.dtypes)["hour"] == "string"


def test_export_keeps_serving_only_rows(spark, small):
    exported = st.serving_export(spark, small)
    kept = q.serving_only_rows(spark, small)
    assert kept.count() > 0
    assert kept.join(exported, list(exported.columns), "left_anti").count() == 0


def test_bootstrap_creates_the_table(spark, small):
    out = st.serving_bootstrap(spark, small)
    g = spark.read.parquet(f"{small}/gold_hourly.parquet")
    assert spark_bag(out) == spark_bag(serving.serving_form(g))
    assert dict(out.dtypes)["hour"] == "timestamp_ntz"


def test_upsert_statement_rewrites_only_distinct_metrics():
    sql = serving_upsert_sql("weather_hourly", "stage_x")
    assert "ON CONFLICT (hour, latitude, longitude)" in sql and "FROM stage_x" in sql
    assert sql.count("IS DISTINCT FROM") == 7 and "updated_at IS DISTINCT" not in sql
    ddl = serving_table_ddl("weather_hourly")
    assert "PRIMARY KEY (hour, latitude, longitude)" in ddl and ddl.count("NOT NULL") == 5


def test_jdbc_settings_are_required():
    try:
        JdbcServingSink.from_env({})
    except KeyError as exc:
        assert "SERVING_DB_HOST" in str(exc)
    else:
        raise AssertionError("missing settings must fail")
    sink = JdbcServingSink.from_env({"SERVING_DB_HOST": "h", "SERVING_DB_PORT": "5432", "SERVING_DB_NAME": "d",
                                     "SERVING_DB_USER": "u", "SERVING_DB_PASSWORD": "p"}, staging_table="s1")
    assert sink.url == "jdbc:postgresql://h:5432/d" and sink.staging_table == "s1"


class Session:
    """Stands for a database connection and writes down what is asked of it."""

    def __init__(self, broken=None):
        self.log, self.broken = [], broken

    def __getattr__(self, name):
        return lambda *values: self.log.append((name, *values))

    def prepareStatement(self, sql):
        self.statement = sql
        return self

    def executeUpdate(self):
        self.log.append(self.statement)
        if self.statement == self.broken:
            raise RuntimeError(f"cannot run {self.statement}")
        return len(self.log)


def test_statements_are_committed_together_or_taken_back(spark):
    good, bad = Session(), Session(broken="two")
    sink = lambda session: JdbcServingSink("jdbc:x", "u", "p", connect=lambda *_: session)
    assert sink(good).run_together(spark, "one", "two") == 3
    assert good.log[:4] == [("setAutoCommit", False), "one", "two", ("commit",)] and good.log[-1] == ("close",)
    with pytest.raises(RuntimeError, match="cannot run two"):
        sink(bad).run_together(spark, "one", "two", "three")
    assert bad.log == [("setAutoCommit", False), "one", "two", ("rollback",), ("close",)]


def test_an_export_checks_and_stages_before_it_upserts(spark, monkeypatch):
    session, staged = Session(), []
    sink = JdbcServingSink("jdbc:x", "u", "p", connect=lambda *_: session)
    monkeypatch.setattr(JdbcServingSink, "stage", lambda self, gold, zone: staged.append(len(session.log)))
    sink.export(spark, gold(spark, [dt.datetime(2026, 3, 5, 13, tzinfo=UTC)]))
    assert staged == [0] and [s.split()[0] for s in session.log if isinstance(s, str)] == ["CREATE", "INSERT"]
    with pytest.raises(ServingContractError, match="null_observation_count"):
        sink.export(spark, gold(spark, [dt.datetime(2026, 3, 5, 13, tzinfo=UTC)]).withColumn("observation_count", F.lit(None).cast("long")))
    assert staged == [0]


def test_change_set_null_safe(spark):
    g = gold(spark, [dt.datetime(2026, 3, 5, 13, tzinfo=UTC)]).withColumn("avg_wind_speed", F.lit(None).cast("double"))
    s = serving.serving_form(g)
    assert serving.serving_change_set(s, s).count() == 0
    changed = s.withColumn("avg_wind_speed", F.lit(1.0))
    assert serving.serving_change_set(s, changed).count() == 1
