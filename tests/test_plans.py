"""Plan shape: filters reach the scan, no Python runs per row."""

from meterline import schemas
from meterline.operators.customers import daily_history
from meterline.plans import jobs
from meterline.sources.tables import read_messages
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_job_plan(spark):
    root = data_dir("sf0.001")
    for job in (jobs.enriched_events, jobs.hourly_mail_bytes, jobs.decoded_messages,
                jobs.stream_app_bytes, jobs.lambda_serving_view, jobs.registered_usage_gap):
        plan = _plan(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_stored_report_pushes_type_filter_and_prunes_columns(spark):
    plan = _plan(jobs.stored_quota_report(spark, data_dir("sf0.001")))
    assert "EqualTo(type,mail_bytes_total)" in plan
    assert "ReadSchema: struct<email:string,quota:bigint>" in plan


def test_hourly_metrics_sum_before_the_join(spark):
    df = jobs.hourly_antenna_bytes(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate" in optimized[join_at:]


def test_topic_is_dealt_over_the_tasks_that_are_asked_for(spark, scratch):
    rows = spark.createDataFrame([(None, b"{}", "t", 0, i, None, 0) for i in range(100)], schemas.BROKER_RECORD)
    rows.coalesce(1).write.parquet(f"{scratch}/antenna_messages.parquet")
    assert read_messages(spark, scratch).rdd.getNumPartitions() == 1
    spark.conf.set("meterline.topic.tasks", "5")
    try:
        assert read_messages(spark, scratch).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("meterline.topic.tasks")


def test_late_hours_are_refreshed_from_messages_decoded_once(spark, monkeypatch):
    read = []
    refresh = jobs.refresh_hours
    monkeypatch.setattr(jobs, "refresh_hours", lambda events, *rest: read.extend(events.inputFiles()) or refresh(events, *rest))
    jobs.refresh_late_hours(spark, data_dir("sf0.001"))
    assert read and not any("antenna_messages" in file for file in read)


def test_daily_history_never_holds_all_devices_of_each_level(spark):
    root = data_dir("sf0.001")
    plan = _plan(daily_history(spark.read.parquet(f"{root}/usage_lake.parquet"), spark.read.parquet(f"{root}/user_metadata.parquet")))
    by_level = [line for line in plan.split("Generate explode")[0].splitlines() if "HashAggregate(keys=" in line]
    assert by_level and not any(" id#" in line.split("functions=")[0] for line in by_level)
