"""Benchmark passages in training documents, by Wu-Manber search over words.

The search slides a window over a document's words and looks only at the last
block of words in it. A shift table tells how far the window can move before
any test string could end there; most positions are never looked at. Where
the shift is zero, the block's bucket lists the test strings that end in it,
and a direct comparison confirms them.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterline.llm.tables import ascii_lower, read, saved, with_columns

# Words are runs of letters, digits and non-ASCII characters; other ASCII separates them.
_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_TO_WORDS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if b in _WORD_BYTES else 0x20 for b in range(256))
RESULTS = ["n_words", "n_hit", "hit_spans", "hit_items"]
# Separators of the same words for SQL functions.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class WuManber:
    """Finds test strings of ``length`` words each in lists of words."""

    def __init__(self, strings: Iterable[tuple[bytes, ...]], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], set[tuple[bytes, ...]]] = {}
        for s in strings:
            for end in range(self.block, length + 1):
                block = s[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, length), length - end)
            self.buckets.setdefault(s[-self.block:], set()).add(s)

    def find(self, text: list[bytes]) -> Iterable[tuple[int, tuple[bytes, ...]]]:
        """Start and test string of every occurrence, from left to right."""
        end, block, length = self.length, self.block, self.length
        shift_of, farthest = self.shifts.get, self.longest_shift
        while end <= len(text):
            last = tuple(text[end - block:end])
            shift = shift_of(last, farthest)
            if shift:
                end += shift
                continue
            here = tuple(text[end - length:end])
            if here in self.buckets[last]:
                yield end - length, here
            end += 1


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The distinct test strings of ``benchmark`` (``item_id``, ``text``), with
    the ids of the items they stand in: ``window`` (words joined by a space)
    and ``items``. An item shorter than a window is one test string; one
    without words has none."""
    tokens = F.filter(F.split(ascii_lower("text"), SEPARATORS), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - window_words + 1, F.lit(1)))
    return (benchmark.select(F.col("item_id").cast("string").alias("item"), tokens.alias("tokens"))
            .where(F.size("tokens") > 0)
            .select("item", "tokens", F.explode(starts).alias("start"))
            .select("item", F.array_join(F.slice("tokens", F.col("start"), F.lit(window_words)), " ").alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _scan(docs: DataFrame, strings: list) -> DataFrame:
    """One pass over ``docs`` for a bounded list of test strings, added to what
    earlier passes found."""
    shared = docs.sparkSession.sparkContext.broadcast([(r.window.encode(), r["items"]) for r in strings])
    searches: list = []

    @F.pandas_udf("n_words bigint, n_hit bigint, hit_spans array<bigint>, hit_items array<string>")
    def scan(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        if not searches:
            known = {tuple(w.split(b" ")): ids for w, ids in shared.value}
            by_length: dict[int, list] = {}
            for s in known:
                by_length.setdefault(len(s), []).append(s)
            searches.extend([known, [WuManber(s, n) for n, s in sorted(by_length.items())]])
        known, engines = searches
        out = []
        for text, old_spans, old_items in zip(texts, spans, items):
            tokens = words(text)
            found = [(int(a), int(b)) for a, b in zip(old_spans[::2], old_spans[1::2])]
            hit = set(old_items)
            for engine in engines:
                for start, s in engine.find(tokens):
                    found.append((start, start + engine.length))
                    hit.update(known[s])
            merged = _merged(found)
            out.append((len(tokens), sum(merged[1::2]) - sum(merged[::2]), merged, sorted(hit)))
        return pd.DataFrame(out, columns=RESULTS)

    result = docs.withColumn("_scan", scan("text", "hit_spans", "hit_items"))
    return result.select(*(c for c in docs.columns if c not in RESULTS), "_scan.*")


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching spans joined; starts and ends in one flat list."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                       strings_per_pass: int = 200_000) -> DataFrame:
    """``docs`` with what they share with ``benchmark``.

    Adds ``n_words``, ``hit_spans`` (start and end word of each stretch inside
    occurrences, as one flat list), ``n_hit`` (words in them) and
    ``hit_items`` (ids of the items, as strings). Columns of these names are
    replaced.

    Only ``strings_per_pass`` test strings are sent to the executors at once;
    a larger benchmark takes several passes over the documents. A null text
    has no words. Items without an id still mark words but are not listed;
    items with the same id are one.
    """
    windows = saved(benchmark_windows(benchmark, window_words), "windows")
    passes = max(1, -(-windows.count() // strings_per_pass))
    result = with_columns(docs, {"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"),
                                 "hit_spans": F.array().cast("array<bigint>"),
                                 "hit_items": F.array().cast("array<string>")})
    # A pass is a range of window hashes; ranges of random hashes are even, so
    # half as many strings again is an ample bound on what one pass collects.
    part = F.pmod(F.xxhash64("window"), F.lit(passes))
    for i in range(passes):
        if i:
            result = saved(result, "scanned")
        result = _scan(result, windows.where(part == i).collect())
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without those that hold a test string of ``benchmark``."""
    return find_contamination(docs, benchmark, window_words).where("n_hit = 0").select(docs.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items."""
    found = find_contamination(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
