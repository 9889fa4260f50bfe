"""The serving store on a relational database over JDBC (PostgreSQL in
production), with the same interface as :class:`~meterline.sources.store.FileStore`.

Spark's JDBC writer commits each partition on its own, so rows are first
written by Spark, in parallel, into a staging table; one short transaction
on the driver then moves them into the serving table:

- ``append``: ``INSERT INTO t SELECT ... FROM staging`` together with the
  table's name and the commit tag in ``meterline_commits``; a tag already
  recorded for the table is skipped, so a replayed micro-batch adds nothing.
- ``replace_hours``: ``DELETE`` the hours, which are staged as a table too,
  then ``INSERT`` the staged rows, in one transaction: readers see the old or
  the new rows of an hour.

Reads go through Spark's JDBC source, which pushes filters down and can read
in parallel on a numeric or time column (``read_options``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterline import schemas
from meterline.functions.timecols import at_hours, bucket_start, hours_frame
from meterline.sources.store import Hours

_COMMITS = "meterline_commits"
_HOURLY = (schemas.HOURLY_TABLE, schemas.QUOTA_TABLE)
_MINUTES = (schemas.MINUTE_TABLE, schemas.ALERT_TABLE)
_APPEND = (schemas.MINUTE_TABLE, schemas.USER_TABLE, schemas.ALERT_TABLE)


class JdbcStore:
    """Serving tables in one database schema reached through ``url``."""

    def __init__(self, spark: SparkSession, url: str, user: str, password: str,
                 driver: str | None = None, read_options: dict[str, str] | None = None,
                 batch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self._props = {"user": user, "password": password}
        if driver:
            self._props["driver"] = driver
        self.read_options = read_options or {}
        self.batch_size = batch_size

    # -- connection for the short commit transactions -----------------------
    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        if "driver" in self._props:
            jvm.java.lang.Class.forName(self._props["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(
            self.url, self._props["user"], self._props["password"])
        conn.setAutoCommit(False)
        return conn

    def _execute(self, conn, sql: str, params: list[str]) -> int:
        stmt = conn.prepareStatement(sql)
        try:
            for i, p in enumerate(params, start=1):
                stmt.setString(i, p)
            return stmt.executeUpdate()
        finally:
            stmt.close()

    def _transaction(self, work) -> object:
        """Run ``work(conn)`` in one transaction; roll back on any error."""
        conn = self._connect()
        try:
            result = work(conn)
            conn.commit()
            return result
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    # -- tables ---------------------------------------------------------------
    def _exists(self, table: str) -> bool:
        try:
            (self.spark.read.format("jdbc").options(url=self.url, **self._props)
                 .option("query", f"SELECT 1 AS x FROM {table} WHERE 1 = 0").load().schema)
            return True
        except Exception as exc:
            if "does not exist" in str(exc).lower() or "not found" in str(exc).lower():
                return False
            raise

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        (df.write.format("jdbc").mode(mode).options(url=self.url, dbtable=table, **self._props)
           .option("batchsize", str(self.batch_size)).save())

    def create_tables(self) -> list[str]:
        """Create the serving tables and the commit log where absent; an
        existing table is never dropped, emptied or replaced."""
        created = []
        wanted = dict(schemas.STORE_TABLES)
        for table, schema in wanted.items():
            if not self._exists(table):
                self._write(self.spark.createDataFrame([], schema), table, "ignore")
                created.append(table)
        self._transaction(lambda c: self._execute(
            c, f"CREATE TABLE IF NOT EXISTS {_COMMITS} (tag VARCHAR(256) PRIMARY KEY)", []))
        return created

    def read(self, table: str, hours: Hours | None = None) -> DataFrame:
        """The table's rows: all, or those of ``hours`` (in a minute table the
        rows within these hours, in an hourly one those of exactly these times)."""
        schema = schemas.STORE_TABLES[table]
        df = (self.spark.read.format("jdbc").options(url=self.url, dbtable=table, **self._props)
              .options(**self.read_options).load())
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if hours is None:
            return df
        if table not in _MINUTES:
            return at_hours(df, hours)
        starts = hours_frame(self.spark, hours).select(bucket_start("timestamp", 3600).alias("_start")).distinct()
        # The database gets the bounds; Spark picks the hours between them.
        first, last = starts.agg(F.unix_micros(F.min("_start")), F.unix_micros(F.max("_start"))).first()
        if first is None:
            return df.limit(0)
        bounded = df.where((F.col("timestamp") >= F.timestamp_micros(F.lit(first)))
                           & (F.col("timestamp") < F.timestamp_micros(F.lit(last + 3_600_000_000))))
        return bounded.join(starts, bucket_start("timestamp", 3600) == F.col("_start"), "left_semi")

    def _stage(self, table: str, df: DataFrame) -> str:
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        self._write(df, staging, "errorifexists")
        return staging

    def _drop(self, staging: str) -> None:
        self._transaction(lambda c: self._execute(c, f"DROP TABLE {staging}", []))

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> bool:
        if table not in _APPEND:
            raise ValueError(f"{table!r} is replaced by hour, not appended")
        tag = f"{table}/{tag or uuid.uuid4().hex}"
        cols = ", ".join(f'"{c}"' for c in schemas.STORE_TABLES[table].fieldNames())
        staging = self._stage(table, df.select(*schemas.STORE_TABLES[table].fieldNames()))

        def commit(conn) -> bool:
            recorded = self._execute(
                conn, f"INSERT INTO {_COMMITS} (tag) SELECT ? WHERE NOT EXISTS "
                      f"(SELECT 1 FROM {_COMMITS} WHERE tag = ?)", [tag, tag])
            if recorded:
                self._execute(conn, f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}", [])
            return recorded == 1

        try:
            return self._transaction(commit)
        finally:
            self._drop(staging)

    def replace_hours(self, table: str, df: DataFrame, hours: Hours) -> None:
        if table not in _HOURLY:
            raise ValueError(f"{table!r} is append-only")
        cols = ", ".join(f'"{c}"' for c in schemas.STORE_TABLES[table].fieldNames())
        staging = self._stage(table, df.select(*schemas.STORE_TABLES[table].fieldNames()))
        staged_hours = self._stage(f"{table}_hours", hours_frame(self.spark, hours).distinct())

        def swap(conn) -> None:
            self._execute(conn, f'DELETE FROM {table} WHERE "timestamp" IN '
                                f'(SELECT "timestamp" FROM {staged_hours})', [])
            self._execute(conn, f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}", [])

        try:
            self._transaction(swap)
        finally:
            self._drop(staging)
            self._drop(staged_hours)
