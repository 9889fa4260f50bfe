"""Schemas of the topic, the lake, the user store and the metric tables."""

from pyspark.sql import types as T

# Broker record layout of the usage topic, as a Kafka-style source delivers it.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One decoded usage message.
USAGE_EVENT = T.StructType([
    T.StructField("bytes", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("app", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("antenna_id", T.StringType()),
])

CALENDAR_COLUMNS = ["year", "month", "day", "hour"]

# A lake row: the event plus the UTC calendar parts it is partitioned by.
LAKE_ROW = T.StructType(
    USAGE_EVENT.fields + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
)

USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("quota", T.LongType()),
])

# Long-format metric row used by both the minute table and the hourly table.
METRIC = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("type", T.StringType()),
])

QUOTA_REPORT = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("usage", T.LongType()),
    T.StructField("quota", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

QUOTA_ALERT = T.StructType(QUOTA_REPORT.fields + [T.StructField("crossed_at", T.TimestampType())])

# Traffic, events and active devices of one day and group.
DAILY_USAGE = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in ("level", "antenna_id", "app")],
    *[T.StructField(name, T.LongType()) for name in ("bytes", "events", "devices")],
])

# How the speed layer treats the records of one broker minute.
PROGRESS = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    *[T.StructField(name, T.LongType()) for name in ("records", "counted", "ignored", "late")],
])

# The newest change of each user id in the user database's change feed.
USER_CHANGE = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    *USER.fields,
    T.StructField("deleted", T.BooleanType()),
])

# Stored metric rows that share a key but not the value.
METRIC_CONFLICT = T.StructType([T.StructField("table_name", T.StringType()), *METRIC.fields])

# Metric names stored in the `type` column, and the event column each groups by.
ANTENNA_BYTES = "antenna_bytes_total"
APP_BYTES = "app_bytes_total"
DEVICE_BYTES = "id_bytes_total"
MAIL_BYTES = "mail_bytes_total"

SPEED_METRICS = {ANTENNA_BYTES: "antenna_id", DEVICE_BYTES: "id", APP_BYTES: "app"}
BATCH_METRICS = {ANTENNA_BYTES: "antenna_id", MAIL_BYTES: "email", APP_BYTES: "app"}

# Serving tables of the store and their schemas.
MINUTE_TABLE = "bytes"
HOURLY_TABLE = "bytes_hourly"
QUOTA_TABLE = "user_quota_limit"
USER_TABLE = "user_metadata"
ALERT_TABLE = "quota_alerts"
CHANGE_TABLE = "user_changes"
CONFLICT_TABLE = "metric_conflicts"
STORE_TABLES = {
    MINUTE_TABLE: METRIC,
    HOURLY_TABLE: METRIC,
    QUOTA_TABLE: QUOTA_REPORT,
    USER_TABLE: USER,
    ALERT_TABLE: QUOTA_ALERT,
    CHANGE_TABLE: USER_CHANGE,
    CONFLICT_TABLE: METRIC_CONFLICT,
}
