"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored by bit, not by row: one bitmap holds one bit of
one component for all rows. A query's scores for the whole block are then sums
of bitmaps, made with carry-save adders. The best rows are selected from the
most significant slice of the scores downward, and only rows near the boundary
are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meterline.llm.tables import read, saved

SLICES = 10
BLOCK_ROWS = 1 << 15


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    """Booleans over rows (last axis) as 64-bit words."""
    rows = flags.shape[-1]
    padded = np.zeros((*flags.shape[:-1], -(-rows // 64) * 64), bool)
    padded[..., :rows] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_slices(weighted: dict[int, list[np.ndarray]], words: int) -> np.ndarray:
    """The sum of bitmaps, each counted as 2 to the power of its key, as slices
    from least to most significant. Three bitmaps of a weight become one of
    that weight and one carry, until one of each weight is left."""
    total, weight = [], 0
    while weight <= max(weighted, default=0):
        stack = np.concatenate(weighted[weight]) if weighted.get(weight) else np.zeros((0, words), np.uint64)
        while len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b = stack[:third], stack[third:2 * third]
            c = stack[2 * third:3 * third] if len(stack) >= 3 else np.zeros_like(a)
            either = a ^ b
            weighted.setdefault(weight + 1, []).append((a & b) | (c & either))
            stack = np.concatenate([either ^ c, stack[3 * third:]])
        total.append(stack[0] if len(stack) else np.zeros(words, np.uint64))
        weight += 1
    return np.array(total)


class BitSlicedBlock:
    """Integer vectors of one length, sliced by bit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        spread = int((vectors.max(axis=0) - self.low).max())
        # Values with more than SLICES bits are quantised; the rest of them widens the boundary.
        self.shift = max(0, spread.bit_length() - SLICES)
        levels = (vectors - self.low).T >> self.shift
        self.n_slices = max(1, int(levels.max()).bit_length())
        self.slices = np.stack([_bitmaps((levels >> b) & 1 == 1) for b in range(self.n_slices)])
        self.everyone = _bitmaps(np.ones(len(ids), bool))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of each row's score, less a constant. For a negative
        component of the query the bits of the vectors are turned over."""
        weighted: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]
        for bit in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero((size >> bit) & 1)
            for b in range(self.n_slices):
                weighted.setdefault(bit + b, []).append(self.slices[b, used] ^ flip[used])
        return add_slices(weighted, len(self.everyone))

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``query_id``'s own."""
        slices = self.scores(query)
        own = np.flatnonzero(self.ids == query_id)
        rivals = self.everyone.copy()
        for row in own:
            rivals[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        better, tied, threshold = np.zeros_like(rivals), rivals, 0
        for b in range(len(slices) - 1, -1, -1):
            ahead = better | (tied & slices[b])
            if int(np.bitwise_count(ahead).sum()) >= k:
                tied, threshold = tied & slices[b], threshold | (1 << b)
            else:
                better, tied = ahead, tied & ~slices[b]
        chosen = better | tied
        if self.shift:
            # What quantising cut off can move a score by less than this much.
            chosen = rivals & _at_least(slices, threshold - int(np.abs(query).sum()))
        rows = _rows(chosen)
        exact = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows][order], exact[order]


def _at_least(slices: np.ndarray, value: int) -> np.ndarray:
    """The rows whose sliced number is ``value`` or more."""
    above, equal = np.zeros_like(slices[0]), np.full_like(slices[0], ~np.uint64(0))
    if value <= 0:
        return equal
    for b in range(len(slices) - 1, -1, -1):
        if value >> b & 1:
            equal = equal & slices[b]
        else:
            above, equal = above | (equal & slices[b]), equal & ~slices[b]
    return above | equal


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, queries_per_pass: int = 4_096) -> DataFrame:
    """For each query its ``k`` best vectors: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product.

    Both tables have ``vec_id`` and ``vector`` (array of bigint). Candidates are
    all vectors of the query's length but those with its own id; ties go to
    the smaller ``vec_id``, and equal rows count one by one. Rows with a null
    id, vector or component take no part. At most ``queries_per_pass`` queries
    are sent to the executors at once; each pass reads all vectors.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)").select("vec_id", "vector")

    spark = vectors.sparkSession
    queries = saved(whole(queries), "queries")
    passes = max(1, -(-queries.count() // queries_per_pass))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    found = None
    for i in range(passes):
        shared = spark.sparkContext.broadcast([(r[0], np.array(r[1], np.int64)) for r in queries.where(part == i).collect()])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for ids, rows in _blocks(batches):
                block = BitSlicedBlock(ids, rows)
                for query_id, query in shared.value:
                    if len(query) == rows.shape[1]:
                        best, scores = block.top(query_id, query, k)
                        yield pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores})

        best = whole(vectors).mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
        found = best if found is None else saved(found, "found").union(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of equal length, up to BLOCK_ROWS at a time."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
    for batch in batches:
        for vec_id, vector in zip(batch["vec_id"], batch["vector"]):
            rows = waiting.setdefault(len(vector), [])
            rows.append((vec_id, vector))
            if len(rows) == BLOCK_ROWS:
                yield _block(waiting.pop(len(vector)))
    yield from map(_block, waiting.values())


def _block(rows: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r[0] for r in rows], np.int64), np.stack([r[1] for r in rows]).astype(np.int64)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all ``embeddings``, of every fiftieth one,
    with components in steps of 1/256."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = read(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(steps, steps.where("vec_id % 50 = 0"))
