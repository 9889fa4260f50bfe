"""Helpers shared by the corpus operators: inputs, written steps, ASCII text."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.session import fresh_dir

# The ASCII white space that separates words: space and \x09 to \x0D.
ASCII_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh table in the shared checkpoint folder and read
    back: later steps neither recompute it nor depend on the executors that
    made it."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    taken = {name.lower() for name in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]


def without_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns of these names (in any case)."""
    return df.select(*_other_columns(df, names))


def with_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with result columns; a column of the same name (in any case) is replaced."""
    return df.select(*_other_columns(df, columns), *(value.alias(name) for name, value in columns.items()))
