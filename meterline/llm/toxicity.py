"""Toxic documents, by comparing two Kneser-Ney language models.

One model is learnt from toxic documents, the other from ordinary ones. Both
give each word a probability after the word before it. What they have seen
often enough keeps its own count, less a fixed discount; the mass that is freed
goes from pairs of words to single words, and from these to counts of contexts
over the whole corpus, which both models share.

An expression keeps counts of its own only if its share of toxic documents is
further from the usual one than chance explains. So rare expressions, and the
many that toxic and ordinary text use alike, are equally likely in both models,
and a few insults are not drowned by the noise of a long text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.llm.tables import read, saved, with_columns

DISCOUNT = 0.75
WORD = re.compile(r"[^\W_]+")


def expressions(text: Column) -> Column:
    """The words of a text, lower-cased: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def class_counts(docs: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """In how many documents each word, and each ``word`` right after another
    (``before``, else null), is found, for each condition of ``counts``."""
    words = docs.select(expressions(F.col("text")).alias("words"), *(c.alias(n) for n, c in counts.items()))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    found = words.select(F.explode(F.array_distinct(F.concat("words", F.array_compact(pairs)))).alias("entry"), *counts)
    parts = F.split("entry", " ")
    return found.groupBy("entry").agg(*(F.count_if(n).alias(n) for n in counts)).select(
        F.when(F.size(parts) == 2, parts[0]).alias("before"), F.element_at(parts, -1).alias("word"), *counts)


def telling(toxic: Column, ordinary: Column, share: float, errors: float) -> Column:
    """Whether an expression's toxic documents are over ``errors`` standard
    errors from ``share`` of all of its documents. What toxic documents never
    use does not tell: it may just be of a language without toxic examples."""
    n = toxic + ordinary
    return (toxic > 0) & (n > 1) & (F.abs(toxic - n * share) > errors * F.sqrt(n * share * (1 - share) + 0.25))


def shared_contexts(docs: DataFrame, words: DataFrame) -> tuple[dict[str, int], int]:
    """After how many different words each of ``words`` (``word``) stands in
    ``docs``, and how many different pairs of neighbours there are in all. Pairs
    that end in other words are counted to about one percent.

    ``words`` is sent to all tasks; it must be known to be small.
    """
    names = [r.word for r in words.distinct().collect()]
    known = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(names)), "number bigint, word string"))
    text = docs.select(expressions(F.col("text")).alias("word")).withColumn("before", F.concat(F.array(F.lit("")), "word"))
    found = text.select(F.inline(F.arrays_zip("word", "before"))).where("word is not null")
    # One number for a word and the one before it, as all different ones are shuffled.
    bits = 63 - len(names).bit_length()
    pair = F.shiftleft("number", bits).bitwiseOR(F.shiftrightunsigned(F.xxhash64("before"), 64 - bits))
    different = found.join(known, "word").select(pair.alias("pair")).distinct()
    rows = different.groupBy(F.shiftright("pair", bits).alias("number")).count().collect()
    others = found.join(known, "word", "left_anti").agg(F.approx_count_distinct(F.xxhash64("before", "word"), 0.01)).first()[0]
    counts = {names[r.number]: r["count"] for r in rows}
    return counts, sum(counts.values()) + others


@dataclass(frozen=True)
class ToxicityModel:
    """The two models' log-likelihoods, toxic less ordinary, and how their mean
    over the words of a document becomes a probability.

    ``words`` and ``pairs`` have the differences of expressions with counts of
    their own, and ``contexts`` what is added to a word after a word that has
    such pairs. ``other`` is for all other words: the models then differ only
    in how much they leave to the shared counts."""

    words: dict[str, float] = field(default_factory=dict)
    pairs: dict[tuple[str, str], float] = field(default_factory=dict)
    contexts: dict[str, float] = field(default_factory=dict)
    other: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def compare(self, words: Iterable[str]) -> float:
        """The difference of the length-normalised log-likelihoods of a text."""
        total, n, before = 0.0, 0, ""
        for n, word in enumerate(words, 1):
            one = self.words.get(word, self.other)
            if before in self.contexts:
                one = self.pairs.get((before, word), one + self.contexts[before])
            total += one
            before = word
        return total / max(n, 1)

    def evidence(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``evidence``, the result of ``compare``."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def compared(texts: pd.Series) -> pd.Series:
            return pd.Series([model.value.compare(m[0] for m in WORD.finditer(t or "")) for t in texts], dtype=float)

        return with_columns(docs, {"evidence": compared(F.lower("text"))})

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability of being toxic. Null and
        empty texts have the probability that a text without evidence has."""
        chance = 1 / (1 + F.exp(-(F.col("evidence") * self.slope + self.offset)))
        return with_columns(self.evidence(docs), {"score": chance}).drop("evidence")


@dataclass(frozen=True)
class ClassTotals:
    """Of one class: its documents, and the sum of its words' document counts."""

    documents: int
    words: int


def compare_models(entries: Iterable[tuple], toxic: ClassTotals, ordinary: ClassTotals,
                   contexts: dict[str, int], all_contexts: int, errors: float) -> ToxicityModel:
    """Both models from the counts of telling expressions.

    ``entries`` are (before or None, word, counts, counts of all pairs with
    ``before``), counts being of toxic and ordinary documents. ``contexts`` and
    ``all_contexts`` are from ``shared_contexts``. A pair keeps its counts only
    if it also tells more than its two words, by ``errors`` standard errors.
    """
    totals = toxic.words, ordinary.words
    less = lambda counts: [max(n - DISCOUNT, 0.0) for n in counts]
    own = {word: less(counts) for before, word, counts, _ in entries if before is None}
    left = [1 - sum(kept[c] for kept in own.values()) / max(totals[c], 1) for c in (0, 1)]

    def chances(word: str) -> list[float]:
        kept = own.get(word, (0.0, 0.0))
        return [kept[c] / max(totals[c], 1) + left[c] * contexts.get(word, 1) / max(all_contexts, 1) for c in (0, 1)]

    ratio = lambda pair: math.log(pair[0] / pair[1])
    words, other = {word: ratio(chances(word)) for word in own}, ratio(left)
    after = defaultdict(dict)
    for before, word, counts, followers in entries:
        if before is not None:
            usual = math.log(toxic.documents / ordinary.documents) + words.get(before, 0.0) + words.get(word, 0.0)
            n, share = sum(counts), 1 / (1 + math.exp(-usual))
            if abs(counts[0] - n * share) > errors * math.sqrt(n * share * (1 - share) + 0.25):
                after[before][word] = less(counts), followers
    pairs, rest = {}, {}
    for before, found in after.items():
        followers = [max(n, 1) for n in next(iter(found.values()))[1]]
        free = [1 - sum(kept[c] for kept, _ in found.values()) / followers[c] for c in (0, 1)]
        rest[before] = ratio(free)
        for word, (kept, _) in found.items():
            pairs[before, word] = ratio([kept[c] / followers[c] + free[c] * chances(word)[c] for c in (0, 1)])
    return ToxicityModel(words, pairs, rest, other)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope, never below zero, and offset of a logistic curve, slightly drawn to zero."""
    scale = x.std() if len(x) and x.std() > 0 else 1.0
    data, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        gradient = data.T @ (p - y) + 0.01 * weights
        step = np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2), gradient)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(weights[0] / scale), 0.0), float(weights[1])


def logistic_loss(x: np.ndarray, y: np.ndarray, slope: float, offset: float) -> float:
    return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (x * slope + offset)).mean()) if len(x) else 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, min_errors: tuple[float, ...] = (2.0, 3.0, 4.0, 6.0, 10.0, 16.0),
                 documents_per_class: int = 20_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    About ``documents_per_class`` labelled documents of each class are used,
    chosen by a hash of their id; the shared counts are of all ``docs``. The
    logistic curve is fitted on one half of the labelled documents, with models
    of the other half, and so is the number of standard errors from which an
    expression tells, one of ``min_errors``: with many documents even the
    languages of the two classes differ by several. Without documents of both
    classes every score is the share of toxic ones. Null labels are ignored.
    """
    marked = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    sizes = marked.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary")).first()
    if not (sizes.toxic and sizes.ordinary):
        share = (sizes.toxic + 0.5) / (sizes.toxic + sizes.ordinary + 1) if sizes.toxic or sizes.ordinary else 0.01
        return ToxicityModel(offset=math.log(share / (1 - share)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    bound = F.when(F.col("toxic"), documents_per_class / sizes.toxic).otherwise(documents_per_class / sizes.ordinary)
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(marked.where(place < bound)), "doc_id")
                   .withColumn("half", F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.lit(2)) == 0), "labelled")
    toxic, half = F.col("toxic"), F.col("half")
    parts = {"all": {"toxic": toxic, "ordinary": ~toxic}, "half": {"toxic_half": toxic & half, "ordinary_half": ~toxic & half}}
    columns = {name: c for part in parts.values() for name, c in part.items()}
    counts = saved(class_counts(sample, columns), "class-counts")
    documents = sample.agg(*(F.count_if(c).alias(n) for n, c in columns.items())).first()
    words = counts.where("before is null").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in columns)).first()
    share = {part: (documents[t] + 0.5) / (documents[t] + documents[o] + 1) for part, (t, o) in parts.items()}
    tells = lambda part, errors: telling(*map(F.col, parts[part]), share[part], errors)

    # A few expressions of a bounded number of documents: small enough for one machine.
    found = saved(counts.where(tells("all", min(min_errors)) | tells("half", min(min_errors))), "telling")
    followers = counts.where("before is not null").join(found.select("before").distinct(), "before").groupBy("before").agg(
        *(F.sum(n).alias(f"{n}_after") for n in columns))
    entries = saved(found.join(followers, "before", "left"), "telling-pairs")
    contexts, all_contexts = shared_contexts(docs, found.select("word").distinct())

    def learn(part: str, errors: float) -> ToxicityModel:
        names = list(parts[part])
        rows = entries.where(tells(part, errors)).collect()
        return compare_models([(r.before, r.word, [r[n] for n in names], [r[f"{n}_after"] for n in names]) for r in rows],
                              *(ClassTotals(max(documents[n], 1), words[n]) for n in names), contexts, all_contexts, errors)

    fits = []
    for errors in min_errors:
        seen = learn("half", errors).evidence(sample.where(~half)).select("evidence", toxic.cast("double").alias("toxic")).toArrow().to_pandas()
        x, y = seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float)
        slope, offset = fit_logistic(x, y)
        fits.append((logistic_loss(x, y, slope, offset), errors, slope, offset))
    _, errors, slope, offset = min(fits)
    # The classes are not sampled alike if one has more than enough documents.
    rarer = math.log(min(1, documents_per_class / sizes.ordinary) / min(1, documents_per_class / sizes.toxic))
    return replace(learn("all", errors), slope=slope, offset=offset + rarer)


def held_out() -> Column:
    """A fifth of the documents, by id, whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are likelier toxic than not."""
    scored = fit_toxicity(docs, labels).score(docs.withColumn("_columns", F.struct(*docs.columns)))
    return scored.where("score < 0.5").select("_columns.*")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from labels that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(docs, read(spark, folder, "labels").where(~held_out())).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
