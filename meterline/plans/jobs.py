"""Ready-to-run jobs over a folder of tables (``<name>.parquet`` each).

Every job takes the session and the folder and returns a DataFrame; jobs
that write (the store, the lake, the archive) write under a fresh folder in
the session's checkpoint root and return what they wrote, read back.

Tables used: ``antenna_messages`` (broker records of the usage topic),
``usage_lake`` (landed events), ``user_metadata``, ``user_arrivals`` and
``user_changes`` (the user store, new user records and changes to them), ``bytes_hourly`` and ``bytes_stream`` (the
stored hourly and one-minute metrics).
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start, with_calendar
from meterline.operators import checks, customers, hourly, serving
from meterline.operators.enrich import enrich_events
from meterline.operators.history import historic_quota_violations, user_history
from meterline.operators.hourly import hourly_metric, hourly_metrics
from meterline.operators.messages import decode_messages, undecodable_messages
from meterline.operators.quota import device_quota_violations, quota_violations, top_over_quota
from meterline.plans.batch_layer import lake_hours, refresh_hours, run_backfill, run_hour, write_hours
from meterline.session import checkpoint_root, fresh_dir
from meterline.sources import tables
from meterline.sources.fs import FileSystem
from meterline.sources.lake import archive_hours, lake_hour_scan, read_lake
from meterline.sources.store import FileStore, history_table
from meterline.streaming import replay
from meterline.streaming.speed_layer import (
    decoded_stream, file_source, read_progress, start_lake_sink, start_late_sink, start_progress_sink,
    start_speed_layer, start_topic_copy,
)


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_lake_table(spark, root)


def _users(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_users(spark, root)


# -- batch layer over the whole lake ---------------------------------------
def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Lake events joined to their user rows (name, email, quota)."""
    return enrich_events(_lake(spark, root), _users(spark, root))


def hourly_antenna_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per antenna over registered devices' lake events."""
    return hourly_metric(_lake(spark, root), _users(spark, root), schemas.ANTENNA_BYTES)


def hourly_mail_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per user email, pooling devices that share the email."""
    return hourly_metric(_lake(spark, root), _users(spark, root), schemas.MAIL_BYTES)


def hourly_app_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per app over registered devices' lake events."""
    return hourly_metric(_lake(spark, root), _users(spark, root), schemas.APP_BYTES)


def hourly_device_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per registered device over the lake."""
    return hourly.hourly_device_bytes(_lake(spark, root), _users(spark, root))


def device_quota_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices over their own hourly quota, hour by hour."""
    return device_quota_violations(_lake(spark, root), _users(spark, root))


def quota_report(spark: SparkSession, root: str) -> DataFrame:
    """Over-quota report from the lake's hourly email totals, written to a
    fresh store's ``user_quota_limit`` and read back."""
    lake, users = _lake(spark, root), _users(spark, root)
    store = FileStore(spark, fresh_dir(spark, "store"))
    store.create_tables()
    report = quota_violations(hourly_metric(lake, users, schemas.MAIL_BYTES), users)
    store.replace_hours(schemas.QUOTA_TABLE, report, lake_hours(lake))
    return store.read(schemas.QUOTA_TABLE)


def metric_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, whether antenna, email and app totals add up alike."""
    return checks.metric_conservation(hourly_metrics(_lake(spark, root), _users(spark, root)))


def registered_usage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: all lake bytes, bytes counted for users, unregistered bytes."""
    return checks.registered_usage_gap(_lake(spark, root), _users(spark, root))


def unregistered_device_usage(spark: SparkSession, root: str) -> DataFrame:
    """Devices without a user record and their traffic."""
    return checks.unregistered_devices(_lake(spark, root), _users(spark, root))


def batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The batch layer over every lake hour, into a fresh store and archive."""
    out = fresh_dir(spark, "backfill")
    store = FileStore(spark, f"{out}/store")
    return run_backfill(_lake(spark, root), _users(spark, root), store, f"{out}/archive")


def refresh_late_hours(spark: SparkSession, root: str, wait_minutes: int = 15) -> DataFrame:
    """Hourly totals that change when hours are rerun for late records. Each
    hour's first run sees the topic's records up to ``wait_minutes`` after the
    hour; only hours with later ones are rerun. Messages are decoded once, into
    a table that all later steps read."""
    decoded = _decoded(spark, root).where("timestamp IS NOT NULL").select("broker_timestamp", *schemas.USAGE_EVENT.fieldNames())
    path = fresh_dir(spark, "events")
    decoded.write.parquet(path)
    events = spark.read.schema(decoded.schema).parquet(path)
    users = _users(spark, root)
    first_run = F.timestamp_micros(F.unix_micros("broker_timestamp")
                                   - F.lit((60 + wait_minutes) * 60_000_000))
    on_time = first_run < bucket_start("timestamp", 3600)
    store = FileStore(spark, fresh_dir(spark, "store"))
    store.create_tables()
    early = events.where(on_time)
    write_hours(early, users, store, lake_hours(early).checkpoint())
    return refresh_hours(events, users, store, lake_hours(events.where(~on_time)).checkpoint())


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of network use of each device, ended by half an hour's pause."""
    return customers.device_sessions(_lake(spark, root))


def usage_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic, events and active devices by antenna and app, written to a
    table by year, month and day of its own and read back."""
    table = history_table(spark, fresh_dir(spark, "history"))
    daily = with_calendar(customers.daily_history(_lake(spark, root), _users(spark, root)))
    table.replace(daily.hint("rebalance", *table.keys))
    return table.read().drop(*table.keys)


def historic_quota_report(spark: SparkSession, root: str) -> DataFrame:
    """Over-quota report of every lake hour by the emails and quotas valid in it,
    in the place of the stored reports of these hours."""
    lake = _lake(spark, root)
    changes = tables.read_table(spark, root, "user_changes")
    store = FileStore(spark, fresh_dir(spark, "store"))
    store.create_tables()
    report = historic_quota_violations(lake, user_history(_users(spark, root), changes))
    store.replace_hours(schemas.QUOTA_TABLE, report, lake_hours(lake))
    return store.read(schemas.QUOTA_TABLE)


def antenna_load_forecast(spark: SparkSession, root: str, day: str | datetime) -> DataFrame:
    """Forecast bytes of each antenna for every hour of ``day``."""
    checkpoint_root(spark)
    return customers.forecast_loads(_lake(spark, root), day)[0]


def batch_hour(spark: SparkSession, root: str, hour: str | datetime) -> DataFrame:
    """The batch layer for one hour, into a fresh store and archive."""
    out = fresh_dir(spark, "batch")
    store = FileStore(spark, f"{out}/store")
    return run_hour(_lake(spark, root), _users(spark, root), store, f"{out}/archive", hour)


def hour_scan(spark: SparkSession, root: str, hour: str | datetime) -> DataFrame:
    """One UTC hour of the lake with its partition columns."""
    return lake_hour_scan(_lake(spark, root), hour)


def archive(spark: SparkSession, root: str, runs: list[str | datetime]) -> DataFrame:
    """Archive the lake hours of each run in turn into a fresh archive
    folder, then read the archive back."""
    path = fresh_dir(spark, "archive")
    lake = _lake(spark, root)
    for hour in runs:
        archive_hours(lake, path, [hour])
    return read_lake(spark, path)


# -- stored metrics and the serving layer -------------------------------------
def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_metric_table(spark, root, "bytes_hourly")


def _minutes(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_metric_table(spark, root, "bytes_stream")


def stored_quota_report(spark: SparkSession, root: str) -> DataFrame:
    """Over-quota report from every stored hourly email total."""
    return quota_violations(_hourly(spark, root), _users(spark, root))


def top_five_over_quota(spark: SparkSession, root: str) -> DataFrame:
    """The five largest over-quota usages of the stored report."""
    return top_over_quota(stored_quota_report(spark, root), 5)


def app_usage(spark: SparkSession, root: str) -> DataFrame:
    """Total bytes per app over the stored one-minute windows."""
    return serving.app_usage(_minutes(spark, root))


def lambda_serving_view(spark: SparkSession, root: str) -> DataFrame:
    """Hourly antenna and app totals, batch first, speed layer otherwise."""
    return serving.lambda_view(_hourly(spark, root), _minutes(spark, root))


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Batch against speed-layer hourly totals where both have rows."""
    return checks.layer_reconciliation(_hourly(spark, root), _minutes(spark, root))


def stored_metric_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Metric keys stored more than once, per serving table."""
    return checks.stored_duplicates({"bytes_hourly": _hourly(spark, root),
                                     "bytes_stream": _minutes(spark, root)})


# -- the usage topic ----------------------------------------------------------
def _messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_messages(spark, root)


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return replay.decoded_with_broker_time(_messages(spark, root))


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every broker record decoded into a typed usage event."""
    return decode_messages(_messages(spark, root))


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Broker records whose value is not one whole JSON object, written to a
    quarantine table of their own (Parquet under a fresh folder) and
    returned from it."""
    path = fresh_dir(spark, "quarantine")
    undecodable_messages(_messages(spark, root)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def minute_totals_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """One-minute antenna, device and app totals over the whole topic, with
    no lateness cut-off."""
    return replay.window_totals(_decoded(spark, root), 60)


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stored usage topic as a stream of broker records."""
    return file_source(spark, _topic_path(spark, root), min_partitions=spark.sparkContext.defaultParallelism)


def run_speed_layer(topic: DataFrame, records: DataFrame, store: FileStore, checkpoint: str,
                    **options) -> None:
    """Run the speed layer's queries over a stored topic until they have read
    all of it. ``topic`` streams the ``records``; ``options`` go to
    ``start_speed_layer``."""
    watermarks = replay.batch_watermarks(replay.decoded_with_broker_time(records))
    layer = start_speed_layer(topic, store, checkpoint, watermarks=watermarks,
                              name=f"speed_{uuid.uuid4().hex[:8]}", trigger={"availableNow": True}, **options)
    for query in layer.queries():
        query.awaitTermination()


def speed_layer_run(spark: SparkSession, root: str) -> DataFrame:
    """The speed layer over the topic: its one-minute totals in a fresh
    store's minute table (returned) and every decoded record in a fresh lake."""
    out = fresh_dir(spark, "speed")
    store = FileStore(spark, f"{out}/store")
    run_speed_layer(topic_stream(spark, root), _messages(spark, root), store, f"{out}/checkpoints", lake_path=f"{out}/lake",
                    lake_writers_per_hour=spark.sparkContext.defaultParallelism)
    return store.read(schemas.MINUTE_TABLE)


def _streamed(spark: SparkSession, root: str, table: str = schemas.MINUTE_TABLE, **options) -> DataFrame:
    out = fresh_dir(spark, "speed")
    store = FileStore(spark, f"{out}/store")
    run_speed_layer(topic_stream(spark, root), _messages(spark, root), store, f"{out}/checkpoints", **options)
    return store.read(table)


def _speed_metric(spark: SparkSession, root: str, metric: str) -> DataFrame:
    return _streamed(spark, root, metrics={metric: schemas.SPEED_METRICS[metric]})


def stream_antenna_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Speed-layer bytes per antenna per emitted one-minute window."""
    return _speed_metric(spark, root, schemas.ANTENNA_BYTES)


def stream_device_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Speed-layer bytes per device per emitted one-minute window."""
    return _speed_metric(spark, root, schemas.DEVICE_BYTES)


def stream_app_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Speed-layer bytes per app per emitted one-minute window."""
    return _speed_metric(spark, root, schemas.APP_BYTES)


def stream_five_minute_totals(spark: SparkSession, root: str) -> DataFrame:
    """The speed layer's three metrics over five-minute windows."""
    return _streamed(spark, root, window_seconds=300)


def live_quota_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Emails whose usage passed a quota within an hour, with the minute, as
    the speed layer raises them."""
    return _streamed(spark, root, schemas.ALERT_TABLE, alert_users=_users(spark, root),
                     metrics={schemas.DEVICE_BYTES: "id"})


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Records the speed layer drops as late, streamed into a side table
    (Parquet under a fresh folder) and returned from it."""
    out = fresh_dir(spark, "late-events")
    decoded = _decoded(spark, root)
    watermarks = replay.batch_watermarks(decoded)
    start_late_sink(decoded_stream(topic_stream(spark, root)), watermarks, f"{out}/data",
                    f"{out}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return spark.read.schema(replay.late_records(decoded, watermarks).schema).parquet(f"{out}/data")


def stream_watermark_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per broker minute: watermark, counted, ignored and late records, as a
    stream over the topic counts them."""
    out = fresh_dir(spark, "progress")
    watermarks = replay.batch_watermarks(_decoded(spark, root))
    start_progress_sink(decoded_stream(topic_stream(spark, root)), watermarks, f"{out}/data",
                        f"{out}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return read_progress(spark, f"{out}/data")


def _topic_path(spark: SparkSession, root: str) -> str:
    """Where a stream finds the stored topic. A folder is named itself, so that
    folders of partitions in it are read as such; a stream takes a single file
    only as a pattern."""
    path = tables.table_path(root, "antenna_messages")
    if FileSystem(spark, path).is_folder(path):
        return path
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}"


def read_message_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic's records from the earliest offsets into a Parquet
    copy, stop, restart from the checkpoint, and read the copy back."""
    out = fresh_dir(spark, "topic")
    for _ in range(2):
        q = start_topic_copy(file_source(spark, _topic_path(spark, root)), f"{out}/data",
                             f"{out}/checkpoint", trigger={"availableNow": True})
        q.awaitTermination()
    return spark.read.schema(schemas.BROKER_RECORD).parquet(f"{out}/data")


def stream_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic's decoded records in a fresh hour-partitioned lake by
    the streaming lake sink, run twice from one checkpoint, and read back."""
    out = fresh_dir(spark, "lake")
    tasks = spark.sparkContext.defaultParallelism
    for _ in range(2):
        records = file_source(spark, _topic_path(spark, root), min_partitions=tasks)
        q = start_lake_sink(decoded_stream(records), f"{out}/lake", f"{out}/checkpoint",
                            name=f"lake_{uuid.uuid4().hex[:8]}", trigger={"availableNow": True},
                            writers_per_hour=tasks)
        q.awaitTermination()
    return read_lake(spark, f"{out}/lake")


def topic_quota_report(spark: SparkSession, root: str) -> DataFrame:
    """Both layers end to end: land the topic in a fresh lake by stream, run
    the batch layer over every landed hour and return its over-quota report."""
    out = fresh_dir(spark, "end-to-end")
    store = FileStore(spark, f"{out}/store")
    run_backfill(stream_to_lake(spark, root), _users(spark, root), store, f"{out}/archive")
    return store.read(schemas.QUOTA_TABLE)


def resent_usage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Over-quota reports of the topic, with the usage when a message that was
    sent twice counts once."""
    return checks.resent_usage(_messages(spark, root), _users(spark, root))


def provision_store(spark: SparkSession, root: str) -> DataFrame:
    """Create the serving tables in a fresh store, load ``user_metadata`` as
    the seed users (each id once), provision again, and read the users back."""
    from meterline.operators.users import provision
    store = FileStore(spark, fresh_dir(spark, "store"))
    seed = _users(spark, root)
    provision(store, seed)
    provision(store, seed)
    return store.read(schemas.USER_TABLE)
