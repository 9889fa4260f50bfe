"""From raw documents to a training mix, in stages.

Each stage gets what the one before has kept, as a written table. All but the
last return the columns of ``documents``; the last adds how often a document
enters the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.line_dedup import LineIndex, drop_repeated_lines
from meterline.llm.mixing import mixed_documents
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.tables import read, saved
from meterline.llm.toxicity import drop_toxic


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, as ``labels`` marks it."""
    return drop_toxic(docs, read(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each line that several documents share stays in the first one only. A
    document that loses its last words this way goes."""
    cleaned = drop_repeated_lines(docs, LineIndex.empty(spark).insert(docs))
    cleaned = cleaned.where((F.col("n_dropped") == 0) | (F.btrim("text") != ""))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with ``copies``."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
