"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through deletion
variants. A fingerprint is cut into so few segments that two linked ones
differ by at most one bit in some segment. Every segment is indexed as it is
and once per bit with that bit as a wildcard, so an equality join brings all
such pairs together, and the bit distance of the whole fingerprints decides.

All joins are merge joins: lists of fingerprints and ids grow with the documents,
and are small enough on disk for Spark to send them through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterline.llm.components import connected_components
from meterline.llm.tables import read, saved, with_columns

BITS = 64
SEED = 42
CHUNK = 1 << 14


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space. A bit is set
    if it is set in over half of the shingles' hashes. A text shorter than a
    shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (bigint)."""

    @F.pandas_udf("bigint")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return with_columns(docs, {"fingerprint": of_text(F.col("text"))})


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct values in ``prints.fingerprint``
    that differ in 1 to ``max_distance`` bits; a pair can be listed twice.

    Of a pair that differs in one bit of a segment, the fingerprint with the
    bit set looks up the one without it; of a pair that agrees in a segment,
    the larger looks up the smaller.
    """
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    exact, unset, set_ = [], [], []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < BITS else -1))
        exact.append(F.struct(F.lit(i * (BITS + 1)).alias("slot"), segment.alias("rest")))
        for bit in range(high - low):
            variant = F.struct(F.lit(i * (BITS + 1) + bit + 1).alias("slot"),
                               segment.bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1)).alias("rest"))
            is_set = F.getbit("fingerprint", F.lit(low + bit)) == 1
            unset.append(F.when(~is_set, variant))
            set_.append(F.when(is_set, variant))

    def index(variants: list, name: str) -> DataFrame:
        return (prints.select(F.col("fingerprint").alias(name), F.explode(F.array_compact(F.array(*exact, *variants))).alias("key"))
                .select(name, "key.slot", "key.rest"))

    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same_segment = F.col("slot") % (BITS + 1) == 0
    return (index(unset, "a").join(index(set_, "b").hint("merge"), ["slot", "rest"])
            .where((distance <= max_distance) & (~same_segment | (F.col("a") < F.col("b"))))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that
    links lead to. Equal fingerprints are one node of the graph, however many
    documents share them. Null and blank texts have fingerprint zero and are
    linked like others. A row without ``doc_id`` links others but never names
    a group; a group of such rows only has a null ``component_id``.
    """
    prints = saved(fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(nodes, max_distance))
    named = nodes.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = saved(named, "simhash-nodes")
    heads = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(heads.hint("merge"), "component").select("fingerprint", "component_id").hint("merge"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest ``doc_id``. Rows without ``doc_id`` stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``, fingerprints in hex."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
