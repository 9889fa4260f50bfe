"""Numpy work over vectors in a table: whole-table sums and Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix, one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of lists, one per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def table_total(df: DataFrame, share: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...],
                kind: type = np.float64) -> np.ndarray:
    """The sum of ``share(batch)`` over all rows of ``df``, an array of ``shape``.

    Each task adds up its own batches. Spark then adds the tasks' cells, so the
    driver gets one array, whatever the number of rows or tasks."""
    cell_type = "bigint" if kind is np.int64 else "double"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += share(batch)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1)[cells])], ["cell", "value"])

    cells = df.mapInArrow(add_up, f"cell bigint, value {cell_type}").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(shape, kind)
    if cells:
        at, values = zip(*cells)
        total.reshape(-1)[list(at)] = values
    return total
