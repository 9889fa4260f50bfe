"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F

from meterline.plans.reference import reference_sql


def _spark_rows(df: DataFrame) -> Counter:
    cols = [F.unix_micros(c).alias(c) if t in ("timestamp", "timestamp_ntz") else F.col(c)
            for c, t in df.dtypes]
    return Counter(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r)
                   for r in df.select(*cols).collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    exprs = [f'epoch_us("{c}") AS "{c}"' if "TIMESTAMP" in str(t).upper() else f'"{c}"'
             for c, t in zip(cols, rel.types)]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return cols, Counter(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v
                               for v in r) for r in rows)


def assert_matches_sql(df: DataFrame, sql_name: str, folder: str) -> int:
    """Assert that ``df`` holds exactly the rows of ``sql/<sql_name>.sql``
    over the tables of ``folder`` (as multisets, same column names)."""
    cols, expected = duckdb_rows(reference_sql(sql_name), folder)
    assert list(df.columns) == list(cols), (df.columns, cols)
    actual = _spark_rows(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sql_name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return sum(expected.values())
