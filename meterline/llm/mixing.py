"""Mixing sources to target weights by weighted fair queueing.

Every copy of a document gets a virtual finish time: the words its source has
sent up to and including it, in shuffled order, divided by the source's
target. Sources with larger targets so advance faster. The mix is the copies
in order of finish time, up to the total budget. Where a long document ends a
small source well before its target, shorter ones behind it fill the gap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from meterline.llm.tables import read, saved

WORD_BREAKS = r"[\x20\x09-\x0D]+"
QUEUE_ORDER = ["finish", "source", "slot", "number", "round"]


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.size(F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """Each source's share of the mix: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row per source with its ``source_size``. Sources in code
    point order, null last, take ``weights`` in turn. The budget is
    ``budget_share`` times all sizes, dealt by weight; no source gets over
    ``max_repeats`` times its size, and what it cannot take goes to the others
    by weight. Sources are the unit here, so one task holds them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.select("source", "source_size", weight.alias("weight")).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources fill up in order of cap per weight. Those before the first that
    # can take its whole share are full, and the rest divide what is left.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(F.max("level").over(everything), F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _running_total(rows: DataFrame, by: list[str], slot: str, order: list[str]) -> DataFrame:
    """``rows`` with ``total``, the running sum of ``size`` within ``by``.

    ``slot`` numbers consecutive stretches of the order. The stretches are
    summed first, so a task sorts one stretch, never a whole group.
    """
    keys = [*by, slot]
    earlier = Window.partitionBy(*by).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.sum("size").alias("_size")).select(
        *(F.col(c).alias(f"_{c}") for c in keys), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_within", F.sum("size").over(within))
            .join(offsets, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
            .withColumn("total", F.col("_within") + F.col("_before")).drop("_within", *offsets.columns))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5, max_repeats: int = 2,
        seed: int = 7) -> DataFrame:
    """How often each document enters the mix.

    Returns a row per row of ``docs`` (``doc_id``, ``text``, ``source``):
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``copies``, 0 to ``max_repeats``. A null text has size 0. Documents
    without words are free and come with those around them. The order is a
    hash of id and text, so reruns agree; equal rows are told apart by number.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "sizes")
    n_rows, words = sized.agg(F.count("*"), F.sum("size")).first()
    # As many slots as rows in a slot: neither the list of slots nor a slot gets large.
    slots = max(1, math.isqrt(n_rows))

    in_slot = Window.partitionBy("source", "slot").orderBy("place", "doc_id")
    shuffled = (sized.withColumn("slot", F.pmod(F.shiftrightunsigned("place", 20), F.lit(slots)))
                .withColumn("number", F.row_number().over(in_slot)))
    queued = _running_total(shuffled, ["source"], "slot", ["number"])
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_share, max_repeats)
    targets = targets.withColumnRenamed("source", "_source")

    sent = F.col("total") + F.col("round") * F.col("source_size")
    finish = F.when(F.col("target") > 0, sent / F.col("target")).otherwise(F.col("slot") / slots)
    copies = saved(queued.drop("place").join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                   .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
                   .withColumn("finish", finish).drop("total"), "queue")

    # Sources spend their targets evenly over finish times 0 to 1, so equal
    # stretches of time hold about equal numbers of words.
    timed = copies.withColumn("stretch", F.floor(F.col("finish") * slots))
    # Finish time 1 is a source's target: what a long document leaves of it is not for other sources.
    enters = (F.col("total") <= (words or 0) * budget_share) & (F.col("finish") <= 1 + 1e-9)
    queue = saved(_running_total(timed, [], "stretch", QUEUE_ORDER).withColumn("enters", enters).drop("total"), "mix")
    return (_fill_gaps(queue).groupBy("doc_id", "source", "slot", "number", "size", "source_size", "target")
            .agg(F.count_if("enters").alias("copies"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def _fill_gaps(queue: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """``queue`` with more copies marked in ``enters`` where a source misses
    its target by over ``tolerance``.

    The next copies in the queue that are no longer than the gap enter as long
    as they fit, and again for what is then left, until none fits. Only the
    rows of such sources are rewritten: those in which one document is a large
    part of the target.
    """
    sent = F.sum(F.when(F.col("enters"), F.col("size")).otherwise(0))
    gaps = saved(queue.groupBy(F.col("source").alias("_source")).agg((F.max("target") - sent).alias("gap"), F.max("target").alias("_target"))
                 .where(F.col("gap") > tolerance * F.col("_target")).drop("_target"), "gaps")
    same = F.col("source").eqNullSafe(F.col("_source"))
    short, fits = saved(queue.join(gaps, same).drop("_source"), "short-sources"), ~F.col("enters") & F.col("size").between(1, F.col("gap"))
    while not short.where(fits).isEmpty():
        tried = _running_total(short.where(fits), ["source"], "stretch", QUEUE_ORDER)
        tried = saved(tried.withColumn("enters", F.col("total") <= F.col("gap")).drop("total"), "tried")
        added = tried.groupBy(F.col("source").alias("_source")).agg(sent.alias("added"))
        short = saved(short.where(~fits).unionByName(tried).join(added, same, "left")
                      .withColumn("gap", F.col("gap") - F.coalesce("added", F.lit(0))).drop("_source", "added"), "short-sources")
    return queue.join(gaps, same, "left_anti").unionByName(short.drop("gap"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5,
                    max_repeats: int = 2) -> DataFrame:
    """The rows of ``docs`` that enter the mix, with ``copies``, how often each
    does. A column ``copies`` in ``docs`` is replaced; rows without ``doc_id``
    cannot be named and stay out."""
    counts = mix(docs, weights, budget_share, max_repeats).where("copies > 0")
    counts = counts.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(counts.hint("merge"), "doc_id")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
