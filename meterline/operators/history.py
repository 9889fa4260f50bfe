"""The user store as it was in each hour, and quota reports by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start
from meterline.operators.hourly import HOUR

_USER = schemas.USER.fieldNames()


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change of each non-null id with the highest version; copies count once."""
    others = [c for c in schemas.USER_CHANGE.fieldNames() if c not in ("version", "id")]
    newest = changes.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct("version", *others)).alias("c"))
    return newest.select("c.version", "id", *[f"c.{c}" for c in others]).select(*schemas.USER_CHANGE.fieldNames())


def changed_users(users: DataFrame, newest: DataFrame) -> DataFrame:
    """The user table after the ``newest`` change of each id: one row for a
    changed id, none for a deleted one, and all other rows as they were."""
    return (users.join(newest.select("id"), on="id", how="left_anti").select(*_USER)
            .unionByName(newest.where(~F.col("deleted")).select(*_USER)))


def user_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """User rows with the hours in which they are valid, ``since`` to before
    ``until`` (null: open).

    ``users`` is the store before any change. An hour sees the changes valid
    before its end; of those to one id, the highest version counts. A change
    booked late so counts from its own time on, unless a newer one is valid by then.
    """
    fields = [c for c in schemas.USER_CHANGE.fieldNames() if c not in ("version", "changed_at", "id")]
    by_hour = (changes.where(F.col("id").isNotNull() & F.col("changed_at").isNotNull())
               .groupBy("id", bucket_start("changed_at", HOUR).alias("since"))
               .agg(F.max(F.struct("version", *fields)).alias("c")))
    # At most one row for each hour in which an id was changed.
    order = Window.partitionBy("id").orderBy("since")
    earlier = F.max("c.version").over(order.rowsBetween(Window.unboundedPreceding, -1))
    steps = (by_hour.withColumn("_earlier", earlier).where("_earlier is null or c.version > _earlier")
             .withColumn("until", F.lead("since").over(order)))
    first = steps.where("_earlier is null").select("id", F.col("since").alias("until"))
    return (users.join(first, on="id", how="left").select(*_USER, F.lit(None).cast("timestamp").alias("since"), "until")
            .unionByName(steps.where("not c.deleted").select("id", *[f"c.{c}" for c in _USER if c != "id"], "since", "until")))


def _valid(hour: str):
    return ((F.col("since").isNull() | (F.col("since") <= F.col(hour)))
            & (F.col("until").isNull() | (F.col("until") > F.col(hour))))


def historic_quota_violations(events: DataFrame, history: DataFrame) -> DataFrame:
    """The over-quota report of every hour by the emails and quotas valid in it.

    Like ``quota_violations`` over hourly email totals, with the rows of
    :func:`user_history` in the place of today's users. Devices are summed by hour
    before they meet their users."""
    usage = (events.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
             .groupBy(bucket_start("timestamp", HOUR).alias("timestamp"), "id").agg(F.sum("bytes").alias("bytes")))
    emails = history.where(F.col("email").isNotNull())
    mail = (usage.join(emails.select("id", "email", "since", "until"), on="id").where(_valid("timestamp"))
            .groupBy("timestamp", "email").agg(F.sum("bytes").alias("usage")))
    quotas = emails.where(F.col("quota").isNotNull()).select("email", "quota", "since", "until")
    return (mail.join(quotas, on="email").where(_valid("timestamp") & (F.col("usage") > F.col("quota")))
            .select(*schemas.QUOTA_REPORT.fieldNames()))
