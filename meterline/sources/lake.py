"""The hour-partitioned event lake: landing, hour scans, archive and compaction.

The lake is a :class:`~meterline.sources.partitioned.PartitionedTable` of Parquet
files by the UTC ``year/month/day/hour`` of each event's time; events without a
time land in the null partition. Readers of one hour filter on the four partition
columns, which Spark turns into partition pruning, so an hour scan reads only that
hour's folders.

Every commit appears with a single rename. Compaction puts one commit in the place
of several, so :func:`read_lake` gives every row exactly once at any time, also
while a stream goes on landing records. The archive has the same form.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterline import schemas
from meterline.functions.timecols import hour_parts, with_calendar
from meterline.sources.partitioned import PartitionedTable

LAKE_COLUMNS = schemas.LAKE_ROW.fieldNames()


def lake_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The lake (or archive) under ``path``, for upkeep."""
    return PartitionedTable(spark, path, schemas.LAKE_ROW, schemas.CALENDAR_COLUMNS)


def lake_rows(events: DataFrame) -> DataFrame:
    """Decoded events with their UTC calendar parts, in lake column order."""
    return with_calendar(events).select(*LAKE_COLUMNS)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """All current rows of a lake or archive, with their partition columns. A
    folder without snapshots is read as plain Parquet."""
    table = lake_table(spark, path)
    now = table.snapshot()
    return table.read(snapshot=now) if now.number else spark.read.schema(schemas.LAKE_ROW).parquet(path).select(*LAKE_COLUMNS)


def hour_predicate(hour: str | datetime):
    parts = hour_parts(hour)
    cond = None
    for name in schemas.CALENDAR_COLUMNS:
        c = F.col(name) == F.lit(parts[name])
        cond = c if cond is None else cond & c
    return cond


def lake_hour_scan(lake: DataFrame, hour: str | datetime) -> DataFrame:
    """The rows of one UTC hour (any offset in ``hour`` is converted).

    The four equalities are on the partition columns, so on a partitioned
    lake only that hour's folder is read; rows with null calendar parts never
    match."""
    return lake.where(hour_predicate(hour)).select(*LAKE_COLUMNS)


def land_rows(rows: DataFrame, path: str, tag: str | None = None) -> bool:
    """Add lake rows as one commit. Nothing is written, and False returned, if
    the lake got a commit of that ``tag`` before."""
    return lake_table(rows.sparkSession, path).append(rows, tag)


def write_lake(events: DataFrame, path: str) -> None:
    """Append decoded events to the lake, partitioned by their UTC hour.
    Rows are rebalanced by hour first: adaptive execution splits a hot hour
    into tasks of the advisory partition size and merges small hours, so
    files come out evenly sized instead of one per task and hour."""
    land_rows(lake_rows(events).hint("rebalance", *schemas.CALENDAR_COLUMNS), path)


def archive_hours(lake: DataFrame, archive_path: str, hours: list[str | datetime]) -> None:
    """Copy the raw rows of ``hours`` into the archive folder, replacing only
    those hours' partitions: earlier archived hours are kept and rerunning an
    hour rewrites it instead of adding to it. The archive must not sit inside
    the lake folder."""
    cond = None
    for h in hours:
        c = hour_predicate(h)
        cond = c if cond is None else cond | c
    write_archive(lake.where(cond), archive_path)


def write_archive(rows: DataFrame, archive_path: str) -> None:
    """Write lake rows into the archive, replacing exactly the hour partitions
    present in ``rows`` in one commit. Rows are rebalanced by hour: adaptive
    execution splits a hot hour over several tasks and merges small ones."""
    lake_table(rows.sparkSession, archive_path).replace_written(rows.hint("rebalance", *schemas.CALENDAR_COLUMNS))


def compact_lake(spark: SparkSession, path: str) -> int:
    """Merge the small commits of each hour, keeping every row and its
    partition; returns the number of landed commits merged. A rerun with nothing
    new merges none.

    An hour so keeps few files, however many late records it got, and large files
    are not rewritten for small ones. Commits landed meanwhile are left for the
    next compaction, so it can run beside the stream. Run one compaction of a
    lake at a time. Replaced files stay on disk for running readers
    (``lake_table(...).remove_superseded()``).
    """
    return lake_table(spark, path).compact()
