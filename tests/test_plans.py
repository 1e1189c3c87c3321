"""The physical plans the operators are meant to produce."""

from nimbus.plans import queries as q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_is_parsed_once_per_row(spark, small):
    text = optimized(q.clean_observations(spark, small))
    assert text.count("StructField(timezone,VariantType") == 1


def test_latest_per_key_limits_groups_before_the_shuffle(spark, small):
    text = plan(q.latest_per_key(spark, small))
    assert "WindowGroupLimit" in text


def test_no_python_in_the_refinery_plans(spark, small):
    for df in [q.clean_observations(spark, small), q.hourly_stats_from_feed(spark, small),
               q.merge_newer_wins(spark, small), q.merge_changed_only(spark, small)]:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan(q.duplicate_observation_keys(spark, small))
    assert "ReadSchema: struct<latitude:double,longitude:double,weather_time:timestamp>" in text


def test_session_helper_keeps_adaptive_execution_on(spark):
    from nimbus.session import RECOMMENDED, build_session
    session = build_session()
    assert session is spark or session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert RECOMMENDED["spark.sql.adaptive.skewJoin.enabled"] == "true"
