"""Personal data in texts: fixed forms first, then what stands where they stand.

Emails, IP addresses, card and phone numbers are found by their form. They are
the seeds of a bootstrap: the words in front of them become lexical patterns,
and whatever holds a digit and has such words in front becomes an instance.
Patterns and instances form a graph that is scored in turns. A pattern is as good
as its instances are by what else stands in front of them, and seeds are certain.
So identifiers that are found lead to further patterns, ordinary numbers speak
against theirs, and unknown ones that stand nowhere else do neither. Patterns that
end up with high confidence mark identifiers that no fixed form covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.llm.tables import read, saved

# The forms, written so that a search never looks at a run of characters twice:
# a match starts where such a run starts or where the last match ended, and
# what a repeated part has taken is not given back.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Up to 16 words in a row that hold a digit each, without a last punctuation mark: "12-34x", "DE12 3456 78".
NUMBER_LIKE = r"(?<!\S)[^\s0-9]*+[0-9](?:\S*[0-9A-Za-z])?+(?:\x20[^\s0-9]*+[0-9](?:\S*[0-9A-Za-z])?+){0,15}+"
# What every match holds; most texts have none of it and are not searched further.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
# The last one or two words of a text.
LAST_WORDS = r"(?:(?<!\S)\S++\s++)?(?<!\S)\S++\s*+$"
SPAN = "array<struct<start:bigint,stop:bigint,found:string,before:string>>"


def spans(text: Column, pattern: str, hint: str) -> Column:
    """All matches from left to right: ``start``, ``stop`` (code points, stop
    exclusive), ``found`` and ``before``, the two words in front, where ``#``
    stands for an earlier match. ``hint`` is a simple pattern that stands in every match."""
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    matches = F.filter(pieces, lambda p: p.found.isNotNull())

    def place(state: Column, p: Column) -> Column:
        start = state.at + F.char_length(p.gap)
        before = F.regexp_extract(F.concat(state.before, p.gap), LAST_WORDS, 0)
        stop = start + F.char_length(p.found)
        span = F.struct(start.alias("start"), stop.alias("stop"), p.found.alias("found"), before.alias("before"))
        return F.struct(stop.alias("at"), F.concat(before, F.lit("#")).alias("before"), F.array_append(state.spans, span).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("before"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(hint)), F.aggregate(matches, begin, place, lambda state: state.spans)).otherwise(F.array().cast(SPAN))


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts double."""
    from_right = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(from_right, i, F.lit(1)).cast("int") * (2 - i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of a form is a real one of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(F.split(found, r"\."), lambda p: (F.char_length(part(p)) < 3) | ((F.char_length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def pattern_of(before: Column) -> Column:
    """The words in front of a match, lower-cased; empty at the start of a text."""
    return F.lower(F.trim(F.regexp_replace(before, r"\s+", " ")))


def trusted_patterns(places: DataFrame, min_score: float = 0.8, settled: float = 0.01) -> DataFrame:
    """The patterns that stand before personal data.

    ``places`` has ``pattern``, ``instance`` and ``seed`` (boolean); a pattern's
    different instances count once each. A seed speaks for its patterns with 1;
    another instance speaks for a pattern with the mean score of its other
    patterns, and not at all if it has none. A pattern's score is the mean of what
    its instances say, where one more says 0. Scores start at 0 and only grow;
    rounds go on until none grows by more than ``settled``. Returns ``pattern``
    and ``score`` of those with at least ``min_score``, which takes four
    confident instances or more.
    """
    edges = places.where("pattern != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    patterns = edges.groupBy("instance").agg((F.count("*") - 1).alias("others"))
    edges = saved(edges.join(patterns, "instance").where("seed or others > 0"), "places")
    # What seeds say stays; a pattern with fewer voices than its least score takes can never be trusted.
    voices = edges.groupBy("pattern").agg(F.count("*").alias("voices"), F.count_if("seed").alias("seeds"))
    voices = saved(voices.where(F.col("voices") >= min_score * (F.col("voices") + 1)), "patterns")
    links = saved(edges.where("not seed").join(voices.select("pattern"), "pattern").select("pattern", "instance", "others"), "links")
    scores = saved(voices.select("*", (F.col("seeds") / (F.col("voices") + 1)).alias("score"), F.lit(1.0).alias("growth")), "scores")
    while (scores.agg(F.max("growth")).first()[0] or 0) > settled:
        said = links.join(scores.select("pattern", "score"), "pattern")
        totals = said.groupBy("instance").agg(F.sum("score").alias("total"))
        heard = (said.join(totals, "instance").groupBy("pattern")
                 .agg(F.sum((F.col("total") - F.col("score")) / F.col("others")).alias("heard")))
        score = (F.col("seeds") + F.coalesce("heard", F.lit(0.0))) / (F.col("voices") + 1)
        scores = saved(scores.join(heard, "pattern", "left").select(
            "pattern", "voices", "seeds", score.alias("score"), (score - F.col("score")).alias("growth")), "scores")
    return scores.where(F.col("score") >= min_score).select("pattern", "score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and one array of spans for each kind: ``email``, ``ip``,
    ``card``, ``phone`` and ``other``, what the learnt patterns add. ``other``
    never overlaps the rest. A null text is empty and has no spans.
    """
    def of_kind(kind: str) -> Column:
        return F.filter(spans(F.col("text"), FORMS[kind], HINTS[kind]), lambda s: is_valid(kind, s.found)).alias(kind)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("row", "doc_id", *map(of_kind, FORMS), spans(F.col("text"), NUMBER_LIKE, "[0-9]").alias("tokens"))
    found = saved(found, "spans")
    known = F.concat(*FORMS)
    unknown = F.filter("tokens", lambda t: ~F.exists(known, lambda k: (k.start < t.stop) & (t.start < k.stop)))
    places = found.select("row", F.explode(F.concat(F.transform(known, lambda k: F.struct(k.alias("span"), F.lit(True).alias("seed"))),
                                                    F.transform(unknown, lambda t: F.struct(t.alias("span"), F.lit(False).alias("seed"))))).alias("place"))
    places = saved(places.select("row", "place.span", "place.seed", pattern_of(F.col("place.span.before")).alias("pattern")), "contexts")
    patterns = trusted_patterns(places.select("pattern", F.col("span.found").alias("instance"), "seed"))
    added = (places.where("not seed").join(patterns, "pattern").groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("other")))
    return found.join(added, "row", "left").select("doc_id", *FORMS, F.coalesce("other", F.array().cast(SPAN)).alias("other"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all ``documents``: counts, and where each piece stands."""
    listed = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.stop))
    base = F.concat(*map(listed, FORMS))
    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, listed("other")), ",").alias("spans"))
