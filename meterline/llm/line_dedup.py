"""Incremental removal of lines that many documents share.

The index keeps exact tables: which document holds which line, and for every
line how many documents hold it and which comes first. In front of them stand
cuckoo filters, sharded by line hash, that hold the lines of two documents or
more. Cleaning a document asks the filters first, so that lines found in one
document only, the great majority, never reach the exact tables. Cuckoo
filters allow deletion, so documents can be taken out of the index again.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.llm.tables import ASCII_SPACE, ascii_lower, read, saved

LINE = ["hash", "check"]  # 128 bits name a line


class CuckooFilter:
    """A set of 64-bit hashes, four 16-bit marks to a bucket. It never misses a
    member; it takes about one other hash in 8,000 for one."""

    SLOTS = 4

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_size(cls, members: int) -> CuckooFilter:
        buckets = 1 << max(4, (max(members, 1) * 5 // 4 // cls.SLOTS).bit_length())
        return cls(np.zeros((buckets, cls.SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, cls.SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = np.asarray(hashes, np.int64).view(np.uint64)
        marks = np.maximum((h >> np.uint64(48)).astype(np.uint16), 1)
        first = (h & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, first ^ self._jump(marks)

    def _jump(self, marks: np.ndarray | int) -> np.ndarray | int:
        """From either bucket of a mark to the other one."""
        return (np.asarray(marks, np.int64) * 0x5BD1E995) & (len(self.table) - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return (self.table[first] == marks[:, None]).any(1) | (self.table[second] == marks[:, None]).any(1)

    def _fill(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Put marks where their bucket has a free slot, one per bucket; which were placed."""
        free = self.table[buckets] == 0
        placed = np.zeros(len(marks), bool)
        open_ = np.flatnonzero(free.any(1))
        rows = open_[np.unique(buckets[open_], return_index=True)[1]]
        self.table[buckets[rows], free[rows].argmax(1)] = marks[rows]
        placed[rows] = True
        return placed

    def add(self, hashes: np.ndarray) -> bool:
        """Add hashes that the set does not hold; False if it is too full.

        Nearly all find a free slot in one of their buckets and are placed
        together; only the others push marks on to their second buckets."""
        marks, *choices = self._places(hashes)
        left, before = np.arange(len(marks)), -1
        while len(left) and len(left) != before:
            before = len(left)
            for buckets in choices:
                left = left[~self._fill(marks[left], buckets[left])]
        moves = random.Random(0)
        for mark, bucket in zip(marks[left].tolist(), choices[0][left].tolist()):
            for _ in range(500):
                slot = moves.randrange(self.SLOTS)
                mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                bucket ^= int(self._jump(mark))
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(hashes))):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def line_key(line: Column) -> Column:
    """What makes lines equal: no ASCII white space at the ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The lines of each document with a key of at least ``min_chars``:
    ``doc_id``, ``version`` (a hash of the text), ``line`` (from 0) and the
    line's hashes. Documents without an id have no lines here."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "words"))
    keyed = lines.select("doc_id", "version", "line", line_key(F.col("words")).alias("key")).where(F.char_length("key") >= min_chars)
    return keyed.select("doc_id", "version", "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))


@dataclass(frozen=True)
class LineIndex:
    """Which lines documents share. Every change gives a new index; the tables
    of the old one stay as they are."""

    references: DataFrame  # hash, check, doc_id
    counts: DataFrame  # hash, check, n_docs, first_id
    filters: DataFrame  # shard, members, filter
    min_chars: int
    shards: int
    lines_per_filter: int

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = 10, shards: int = 64, lines_per_filter: int = 1_000_000) -> LineIndex:
        """An index without documents. It begins with ``shards`` filters; their
        number doubles when shared lines are more than ``lines_per_filter`` each."""
        line = "hash bigint, check bigint"
        return cls(spark.createDataFrame([], f"{line}, doc_id bigint"),
                   spark.createDataFrame([], f"{line}, n_docs bigint, first_id bigint"),
                   spark.createDataFrame([], "shard bigint, members bigint, filter binary"), min_chars, shards, lines_per_filter)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs`` added; documents that it holds already add nothing."""
        new = document_lines(docs, self.min_chars).select(*LINE, "doc_id").distinct()
        new = saved(new.join(self.references, [*LINE, "doc_id"], "left_anti"), "new-lines")
        batch = new.groupBy(*LINE).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
        counts = self.counts.union(batch).groupBy(*LINE).agg(F.sum("n_docs").alias("n_docs"), F.min("first_id").alias("first_id"))
        return self._with(self.references.union(new), saved(counts, "line-counts"))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents listed in ``doc_ids.doc_id``."""
        kept = saved(self.references.join(doc_ids, "doc_id", "left_anti").select(*LINE, "doc_id"), "kept-lines")
        touched = self.references.join(doc_ids, "doc_id", "left_semi").select(*LINE).distinct()
        again = kept.join(touched, LINE, "left_semi").groupBy(*LINE).agg(
            F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
        return self._with(kept, saved(self.counts.join(touched, LINE, "left_anti").union(again), "line-counts"))

    def _shard(self) -> Column:
        return F.pmod(F.shiftright("hash", 24), F.lit(self.shards)).cast("bigint")

    def _with(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """The index with new exact tables and its filters brought in line."""
        shards, shared = self.shards, counts.where("n_docs > 1").count()
        while shared > shards * self.lines_per_filter:
            shards *= 2
        if shards != self.shards:  # the filters are made anew from the exact tables
            anew = LineIndex.empty(counts.sparkSession, self.min_chars, shards, self.lines_per_filter)
            return anew._with(references, counts)
        was = self.counts.where("n_docs > 1").select(*LINE, F.lit(-1).alias("change"))
        now = counts.where("n_docs > 1").select(*LINE, F.lit(1).alias("change"))
        changes = was.union(now).groupBy(*LINE).agg(F.sum("change").alias("change")).where("change != 0").withColumn("shard", self._shard())

        def update(key: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            added = changes["hash"][changes["change"] > 0].to_numpy()
            removed = changes["hash"][changes["change"] < 0].to_numpy()
            held = int(filters["members"].sum())
            current = CuckooFilter.from_bytes(filters["filter"][0]) if held else CuckooFilter.for_size(len(added))
            current.remove(removed)
            members = held - len(removed) + len(added)
            if members > current.table.size * 0.9 or not current.add(added):
                members, current = -1, CuckooFilter.for_size(1)
            return pd.DataFrame({"shard": [key[0]], "members": [members], "filter": [current.to_bytes()]})

        filters = saved(self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                        .applyInPandas(update, "shard bigint, members bigint, filter binary"), "filters")
        full = filters.where("members < 0").select("shard")
        if full.isEmpty():
            return replace(self, references=references, counts=counts, filters=filters)

        def rebuild(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
            size = 2 * len(lines)
            while not (grown := CuckooFilter.for_size(size)).add(lines["hash"].to_numpy()):
                size *= 2
            return pd.DataFrame({"shard": [key[0]], "members": [len(lines)], "filter": [grown.to_bytes()]})

        grown = (counts.where("n_docs > 1").withColumn("shard", self._shard()).join(full, "shard", "left_semi")
                 .groupBy("shard").applyInPandas(rebuild, "shard bigint, members bigint, filter binary"))
        return replace(self, references=references, counts=counts, filters=saved(filters.where("members >= 0").union(grown), "filters"))

    def repeated_lines(self, docs: DataFrame, rows_per_task: int = 200_000) -> DataFrame:
        """The lines of ``docs`` that a document with a smaller id holds:
        ``doc_id``, ``version`` and ``line``."""
        lines = saved(document_lines(docs, self.min_chars).withColumn("shard", self._shard()), "lines")
        # A line that very many documents hold would overload the task of its
        # shard: each shard's lines are dealt over tasks by their own number.
        sizes = lines.groupBy("shard").count().collect()
        share = min(rows_per_task, max(1_000, sum(r["count"] for r in sizes) // (4 * self.shards)))
        parts = lines.sparkSession.createDataFrame([(r["shard"], -(-r["count"] // share)) for r in sizes], "shard bigint, parts bigint")
        dealt = (lines.join(F.broadcast(parts), "shard")  # one row for each filter
                 .withColumn("part", F.pmod(F.xxhash64("doc_id", "line"), F.col("parts"))).drop("parts"))
        copies = self.filters.join(F.broadcast(parts), "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")

        def ask(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            if not len(filters) or not len(lines):
                return lines.iloc[:0][["doc_id", "version", "line", *LINE]]
            held = CuckooFilter.from_bytes(filters["filter"][0]).holds(lines["hash"].to_numpy())
            return lines.loc[held, ["doc_id", "version", "line", *LINE]]

        maybe = (copies.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part"))
                 .applyInPandas(ask, "doc_id bigint, version bigint, line int, hash bigint, check bigint"))
        return maybe.join(self.counts.where("n_docs > 1"), LINE).where("doc_id > first_id").select("doc_id", "version", "line")


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id in
    ``index`` holds.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced. Kept lines are joined by line feeds. A null or empty text is one
    empty line and becomes empty. Rows without ``doc_id`` keep all lines.
    """
    drops = index.repeated_lines(docs).groupBy("doc_id", "version").agg(F.collect_set("line").alias("_drops"))
    drops = drops.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_drops")

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        def one(text: str | None, drop: np.ndarray | None) -> tuple[str, int, int]:
            lines = (text or "").split("\n")
            gone = set() if drop is None else set(drop.tolist())
            return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)

        return pd.DataFrame(map(one, texts, drops), columns=["text", "n_lines", "n_dropped"])

    # The document's own columns travel as one, so none can clash with those joined to it.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("text").alias("_text"))
    joined = whole.join(drops, (F.col("row.doc_id") == F.col("_id")) & (F.col("_text") == F.col("_version")), "left")
    kept = joined.select("row", without("row.text", "_drops").alias("kept"))
    new = ["text", "n_lines", "n_dropped"]
    return kept.select(*(F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in new), *(F.col(f"kept.{c}") for c in new))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Index all ``documents``, then drop the lines that an earlier one holds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    index = LineIndex.empty(spark).insert(docs)
    return drop_repeated_lines(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
