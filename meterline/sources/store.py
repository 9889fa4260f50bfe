"""The serving store: the serving tables on files, with atomic commits.

Each table is a :class:`~meterline.sources.partitioned.PartitionedTable`:

- ``bytes`` (one-minute metrics) and ``quota_alerts`` are appended to, in a
  partition for each hour. A tag that was applied before is skipped: replaying a
  micro-batch with the same tag adds nothing.
- ``bytes_hourly`` and ``user_quota_limit`` are replaced an hour at a time, in a
  partition for each exact time. A run over any number of hours is one commit,
  and rerunning it never duplicates a row.
- ``user_metadata``, ``user_changes`` and ``metric_conflicts`` are one partition
  each, appended to or replaced as a whole.

Reading some hours opens only their files, whatever the history holds.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from meterline import schemas
from meterline.functions.timecols import bucket_start, hours_frame
from meterline.sources.fs import FileSystem
from meterline.sources.partitioned import PartitionedTable, partition_name

HOURLY_TABLES = (schemas.HOURLY_TABLE, schemas.QUOTA_TABLE)
MINUTE_TABLES = (schemas.MINUTE_TABLE, schemas.ALERT_TABLE)
WHOLE_TABLES = (schemas.USER_TABLE, schemas.CHANGE_TABLE, schemas.CONFLICT_TABLE)
APPEND_TABLES = (*MINUTE_TABLES, schemas.USER_TABLE)

# The partition column of tables in hours: the time in microseconds.
SLOT = "at"

Hours = Union[DataFrame, Iterable[datetime]]


def _slot(table: str) -> Column:
    return F.unix_micros("timestamp" if table in HOURLY_TABLES else bucket_start("timestamp", 3600))


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The daily history under ``path``, partitioned by year, month and day."""
    keys = schemas.CALENDAR_COLUMNS[:3]
    return PartitionedTable(spark, path, StructType(schemas.DAILY_USAGE.fields + [StructField(k, IntegerType()) for k in keys]), keys)


class FileStore:
    """Serving tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    # -- layout -----------------------------------------------------------
    def table_dir(self, table: str) -> str:
        if table not in schemas.STORE_TABLES:
            raise ValueError(f"unknown serving table {table!r}")
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.fs.exists(self.table_dir(table))

    def table(self, name: str) -> PartitionedTable:
        """The stored table, for upkeep. Its rows have the column ``at`` if it is kept by hour."""
        if not self.exists(name):
            raise FileNotFoundError(f"serving table {name!r} does not exist under {self.root}; provision the store first")
        keys = [] if name in WHOLE_TABLES else [SLOT]
        schema = StructType(schemas.STORE_TABLES[name].fields + [StructField(k, LongType()) for k in keys])
        return PartitionedTable(self.spark, self.table_dir(name), schema, keys)

    # -- provisioning -----------------------------------------------------
    def create_tables(self) -> list[str]:
        """Create every serving table that is absent; existing tables are
        never dropped, emptied or replaced. Returns the tables created."""
        created = []
        for table in schemas.STORE_TABLES:
            if not self.exists(table):
                self.fs.mkdirs(self.table_dir(table))
                if not self.exists(table):
                    raise OSError(f"could not create table folder {self.table_dir(table)}")
                created.append(table)
        return created

    # -- reads ------------------------------------------------------------
    def commits(self, table: str) -> list[str]:
        """The tags of the commits that a table consists of."""
        return self.table(table).tags()

    def _parts(self, table: str, hours: Hours) -> list[str]:
        """The partitions of some times: one short name for each reaches the driver."""
        slots = hours_frame(self.spark, hours).select(_slot(table).alias("slot")).distinct().collect()
        return [partition_name([SLOT], [r["slot"]]) for r in slots]

    def read(self, table: str, hours: Hours | None = None, commits: list[str] | None = None) -> DataFrame:
        """The table's current rows, with its own schema. ``hours`` (times, or
        a DataFrame with a ``timestamp`` column) limits an hourly table to
        rows of exactly those times, and a minute table to rows of those hours;
        ``commits`` limits an append-only table to those tags."""
        if hours is not None and table in WHOLE_TABLES:
            raise ValueError(f"{table!r} is not kept by hour")
        stored = self.table(table)
        rows = stored.read(None if hours is None else self._parts(table, hours), commits)
        return rows.select(*schemas.STORE_TABLES[table].fieldNames())

    # -- writes -----------------------------------------------------------
    def _with_slot(self, table: str, df: DataFrame) -> DataFrame:
        return df if table in WHOLE_TABLES else df.withColumn(SLOT, _slot(table))

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> bool:
        """Append ``df`` as one atomic commit. With a ``tag`` that is already
        committed nothing is written and False is returned."""
        if table not in APPEND_TABLES:
            raise ValueError(f"{table!r} is replaced, not appended to")
        return self.table(table).append(self._with_slot(table, df), tag)

    def replace_all(self, table: str, df: DataFrame) -> None:
        """Make ``df``'s rows the whole table in one commit."""
        if table not in WHOLE_TABLES:
            raise ValueError(f"{table!r} is kept by hour")
        self.table(table).replace(df)

    def replace_hours(self, table: str, df: DataFrame, hours: Hours) -> None:
        """Make ``df``'s rows the whole content of ``hours`` in one commit.

        ``hours`` are times, or a DataFrame with a ``timestamp`` column. A
        stored row is replaced if its timestamp is exactly one of them; an
        hour without rows in ``df`` is emptied. Rows of ``df`` at other times
        are an error.
        """
        if table not in HOURLY_TABLES:
            raise ValueError(f"{table!r} is not replaced by hour")
        # Adaptive execution splits a large hour over several files and merges small ones into one each.
        rows = self._with_slot(table, df).hint("rebalance", SLOT)
        self.table(table).replace(rows, self._parts(table, hours))
