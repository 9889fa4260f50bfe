"""Packing of tokenised documents into sequences of a fixed length.

Every source is a queue of tokens. Deficit round-robin fills one window after
the other: a window adds to each queue's deficit what its share of the window
is, and the queues with the largest deficits give their tokens. A queue that gave
more than its share waits; what it got too little is carried to the next window.

The turns repeat in cycles of many windows, which end with all deficits settled.
So a document's place follows from the number of tokens before it in its queue
alone, and all documents are cut and placed at once, in any number of tasks.
Queues that run dry early, or are left with a rest, go on in a further phase
with cycles of their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meterline.llm.tables import read, saved

WINDOW = 1024
CYCLE_WINDOWS = 256
# A queue's turn gives at least so many tokens, so that documents are cut into few pieces.
LEAST_TURN = 128
END_OF_DOCUMENT = 0

# How the tokenizer splits text before merging bytes: English contractions, then
# letters, digits and other signs with a blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Turns:
    """One queue's turns in a cycle that is repeated ``cycles`` times.

    Its tokens from ``first`` on take part, ``quota`` in each cycle. A turn takes
    the tokens from ``start`` on in the quota to ``offset`` in sequence ``window``."""

    first: int
    quota: int
    cycles: int
    first_window: int
    cycle_windows: int
    start: np.ndarray
    window: np.ndarray
    offset: np.ndarray

    def pieces(self, at: int, end: int) -> Iterator[np.ndarray]:
        """Where the queue's tokens from ``at`` to ``end`` go: arrays of first
        token, end, sequence and offset."""
        at, end = max(at, self.first), min(end, self.first + self.quota * self.cycles)
        if at >= end:
            return
        turns = len(self.start)
        first, last = ((t - self.first) // self.quota * turns + np.searchsorted(self.start, (t - self.first) % self.quota, "right") - 1
                       for t in (at, end - 1))
        cycle, turn = np.divmod(np.arange(first, last + 1), turns)
        starts = self.first + cycle * self.quota + self.start[turn]
        begin = np.maximum(starts, at)
        yield np.stack([begin, np.append(starts[1:], end), self.first_window + cycle * self.cycle_windows + self.window[turn],
                        self.offset[turn] + begin - starts])


def quotas(shares: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """Deal ``room`` tokens to queues by their shares; none gets more than it has
    left, and what it cannot use goes to the others by their shares."""
    given = np.zeros(len(left), np.int64)
    while room > given.sum():
        open_ = np.flatnonzero(given < left)
        weight = np.maximum(shares[open_], 1e-12 * shares.max()) if shares.max() > 0 else np.ones(len(open_))
        due = (room - given.sum()) * weight / weight.sum()
        whole = np.floor(due).astype(np.int64)
        whole[np.argsort(whole - due, kind="stable")[: room - given.sum() - whole.sum()]] += 1
        given[open_] = np.minimum(given[open_] + whole, left[open_])
    return given


def round_robin(quota: np.ndarray, windows: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill windows of the given sizes from queues that hold ``quota`` tokens
    each, all of which fit exactly. Returns turns: queue, first token, number of
    tokens, window and offset in it."""
    left, deficit, turns = quota.copy(), np.zeros(len(quota)), []
    for window, size in enumerate(windows):
        deficit += quota * (size / quota.sum())
        room = size
        order = np.argsort(-deficit, kind="stable")
        for least in (LEAST_TURN, size):
            for queue in order[left[order] > 0]:
                turn = int(min(room, left[queue], max(int(deficit[queue]), least if deficit[queue] > 0 or least == size else 0)))
                if turn:
                    turns.append((int(queue), int(quota[queue] - left[queue]), turn, window, size - room))
                    left[queue] -= turn
                    deficit[queue] -= turn
                    room -= turn
            if not room:
                break
    return turns


def schedule(tokens: list[int], weights: list[float] | None = None, window: int = WINDOW) -> list[list[Turns]]:
    """The turns of each queue, given its number of tokens, phase by phase.

    By default queues weigh what they have left, so all last to the end. With
    ``weights`` windows hold these shares for as long as the queues last. Only
    the very last tokens do not fill a window: they go to shorter sequences, each
    as long as a power of two, that need no padding."""
    left, done = np.array(tokens, np.int64), np.zeros(len(tokens), np.int64)
    result, first_window = [[] for _ in tokens], 0
    while left.sum():
        shares = np.array(left if weights is None else weights, float) * (left > 0)
        # A cycle ends, to a window, where the first queue runs dry.
        lasting = (left[shares > 0] / shares[shares > 0]).min() * shares.sum() if shares.any() else 0
        room = int(min(left.sum(), window * min(CYCLE_WINDOWS, max(1, lasting * (1 + 1e-9) // window))))
        if left.sum() - room < window:
            room = int(left.sum())
        sizes = [window] * (room // window) + [1 << b for b in range(room.bit_length(), -1, -1) if (room % window) >> b & 1]
        quota = quotas(shares, left, room)
        used = np.flatnonzero(quota)
        cycles = int((left[used] // quota[used]).min()) if len(sizes) * window == room else 1
        turns = round_robin(quota[used], sizes)
        for i, queue in enumerate(used):
            start, at, offset = np.array([(t[1], t[3], t[4]) for t in turns if t[0] == i], np.int64).T
            result[queue].append(Turns(int(done[queue]), int(quota[queue]), cycles, first_window, len(sizes), start, at, offset))
        done += quota * cycles
        left -= quota * cycles
        first_window += cycles * len(sizes)
    return result


def byte_pairs(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id a line. Control
    strings in a text are ordinary text."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def tokenised(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``source`` of each document, its ``ids`` with the end mark
    (unsigned little-endian 32-bit numbers), the ``task`` that made them and
    ``before``, the number of ids of the same source that came earlier in it."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = f"{docs.select('doc_id').schema[0].simpleString().replace(':', ' ')}, source string, ids binary, task int, before bigint"

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task, counts = byte_pairs(shared.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, before = [], []
            for source, text in zip(batch["source"], batch["text"]):
                found = encoding.encode_to_numpy(text or "", disallowed_special=())
                ids.append(np.append(found, END_OF_DOCUMENT).astype("<u4").tobytes())
                before.append(counts.get(source, 0))
                counts[source] = before[-1] + len(found) + 1
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "ids": ids, "task": task, "before": before})

    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInPandas(tokenise, schema)


def pack(docs: DataFrame, ranks: bytes, weights: dict[str | None, float] | None = None, window: int = WINDOW) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``window`` tokens.

    ``docs`` has ``doc_id``, ``text`` (null: empty) and ``source``; null is a
    source of its own. ``weights`` gives the sources' shares of each sequence
    while they last (those not named come last); by default they are the shares
    of all tokens. ``window`` is a power of two.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (unsigned little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every document ends with the end mark, and each of its tokens is in one piece.
    Rows that share a ``doc_id`` are packed one by one. The driver holds one
    number of tokens for each source.
    """
    tokens = saved(tokenised(docs, ranks), "tokens")
    size = F.octet_length("ids") / 4
    by_task = saved(tokens.groupBy("source", "task").agg(F.sum(size).cast("bigint").alias("tokens")), "token-counts")
    totals = by_task.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()
    plan = dict(zip([r["source"] for r in totals],
                    schedule([r["tokens"] for r in totals], weights and [weights.get(r["source"], 0) for r in totals], window)))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_task.select(F.col("source").alias("queue"), F.col("task").alias("part"),
                            F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin"))
    placed = (tokens.join(begins, F.col("source").eqNullSafe(F.col("queue")) & (F.col("task") == F.col("part")))
              .select("doc_id", "source", (F.col("begin") + F.col("before")).alias("at"), "ids"))
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), max(1, int(batch["ids"].map(len).sum()) >> 24)):
                yield _cut(batch.iloc[rows], shared.value)

    schema = (f"{tokens.schema['doc_id'].simpleString().replace(':', ' ')}, source string, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    return placed.mapInPandas(cut, schema)


def _cut(docs: pd.DataFrame, plan: dict[str | None, list[Turns]]) -> pd.DataFrame:
    places, ids, rows = [], [], []
    for row, (source, at, data) in enumerate(zip(docs["source"], docs["at"], docs["ids"])):
        end = at + len(data) // 4
        found = np.concatenate([p for turns in plan[source] for p in turns.pieces(at, end)], axis=1)
        found[:2] -= at
        ids += [data[4 * a:4 * b] for a, b in found[:2].T.tolist()]
        places.append(found)
        rows += [row] * found.shape[1]
    start, stop, sequence, offset = np.concatenate(places, axis=1) if places else np.zeros((4, 0), np.int64)
    whole = docs.iloc[rows]
    return pd.DataFrame({"doc_id": whole["doc_id"].to_numpy(), "source": whole["source"].to_numpy(), "start": start, "length": stop - start,
                         "ids": ids, "doc_tokens": whole["ids"].map(len).to_numpy() // 4, "sequence_id": sequence, "offset": offset})


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 1024 tokens, with a checksum for each
    piece. ``tokenizers`` is the folder of the rank file ``byte_bpe_50k.tiktoken``
    (default: the environment variable TOKENIZER_DIR)."""
    ranks = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return pack(read(spark, folder, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
