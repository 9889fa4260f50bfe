import math
import random
import re

import pytest

from meterline.llm import toxicity
from tests.llm.rows import documents, table


def corpus(n=1_200):
    """Invented texts of made-up words; every fourth has some made-up insults."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeioustnrl", k=rng.randint(2, 7))) for _ in range(800)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(30, 300))
        if i % 4 == 0:
            for _ in range(max(2, len(words) // 40)):
                words.insert(rng.randrange(len(words)), rng.choice(["bozzk", "Grumph!", "zwack" + rng.choice(plain)]))
        rows.append((i, " ".join(words), "xx", None))
    return rows


def test_held_out_accuracy(spark):
    docs = documents(spark, corpus())
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1_200) if i % 5], "doc_id bigint, toxic int")
    scores = {i: r["score"] for i, r in table(toxicity.fit_toxicity(docs, labels).score(docs), "doc_id").items()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(0, 1_200, 5)]
    assert len(scores) == 1_200 and sum(right) / len(right) > 0.95
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and abs(kept.count() - 900) < 30


def test_insults_count_in_a_language_without_toxic_examples(spark):
    # Every third text is in a second made-up language, where only ordinary ones are labelled.
    rows = [(i, text.translate(str.maketrans("aeioustnrl", "öüäyxqzkjv")) + " bozzk grumph" * (i % 4 == 0) * 3 if i % 3 == 0 else text, *rest)
            for i, text, *rest in corpus()]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1_200) if i % 12], "doc_id bigint, toxic int")
    scores = {i: r["score"] for i, r in table(toxicity.fit_toxicity(docs, labels).score(docs), "doc_id").items()}
    assert sum(scores[i] >= 0.5 for i in range(0, 1_200, 12)) > 80
    assert sum(scores[i] >= 0.5 for i in range(1_200) if i % 4) < 20


def test_common_words_can_threaten_together(spark):
    # Made-up words; all texts have "vurn" and "oskel", toxic ones next to each other.
    rows = []
    for i, text, *rest in corpus():
        words = [w for w in text.split() if not w.startswith(("bozzk", "Grumph", "zwack"))]
        for at in (5, 15, 25):
            words[at:at] = ["vurn", "oskel"] if i % 4 == 0 else ["vurn", words[at], "oskel"]
        rows.append((i, " ".join(words), *rest))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1_200) if i % 5], "doc_id bigint, toxic int")
    docs = documents(spark, rows)
    scores = {i: r["score"] for i, r in table(toxicity.fit_toxicity(docs, labels).score(docs), "doc_id").items()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(0, 1_200, 5)) > 228


def test_many_mildly_telling_words_add_up(spark):
    # Made-up words; toxic texts use half of them twice as often as the others.
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioustnrl", k=6)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, [2 if i % 4 == 0 and n % 2 else 1 for n in range(400)], k=200)), "xx", None) for i in range(1_200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1_200) if i % 5], "doc_id bigint, toxic int")
    docs = documents(spark, rows)
    scores = {i: r["score"] for i, r in table(toxicity.fit_toxicity(docs, labels).score(docs), "doc_id").items()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(0, 1_200, 5)) > 216


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark)
    for labels in ([], [(1, None)], [(1, 0), (2, 0)], [(1, 1)], [(1, 1), (6, 0)], [(1, 1), (2, 0), (6, 0), (7, 1), (8, 0), (10, 1)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        rows = model.score(docs).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(documents(spark, []), spark.createDataFrame([], "doc_id bigint, toxic int")).count() == 0


def test_shared_contexts_count_different_words_before(spark):
    docs = documents(spark)
    pairs = set()
    for r in docs.collect():
        words = re.findall(r"[^\W_]+", (r.text or "").lower())
        pairs |= set(zip(["", *words], words))
    wanted = sorted({word for _, word in pairs})
    found, total = toxicity.shared_contexts(docs, spark.createDataFrame([(w,) for w in wanted], "word string"))
    assert found == {w: sum(word == w for _, word in pairs) for w in wanted} and total == len(pairs)
    some, estimate = toxicity.shared_contexts(docs, spark.createDataFrame([("line",), ("absent",)], "word string"))
    assert some == {"line": found["line"]} and abs(estimate - total) < total / 2


def test_pairs_of_other_words_are_all_counted(spark):
    # Made-up words: 300 different pairs, of which 200 end in a word that is not asked for.
    docs = documents(spark, [(i, f"a{i} b{i} common", "xx", None) for i in range(100)])
    found, total = toxicity.shared_contexts(docs, spark.createDataFrame([("common",)], "word string"))
    assert found == {"common": 100} and abs(total - 300) <= 6


def test_class_counts_equal_a_plain_count(spark):
    docs = documents(spark)
    plain = {}
    for r in docs.collect():
        words = re.findall(r"[^\W_]+", (r.text or "").lower())
        for entry in {(None, w) for w in words} | set(zip(words, words[1:])):
            plain[entry] = plain.get(entry, 0) + 1
    counts = toxicity.class_counts(docs, {"n": toxicity.F.lit(True)}).collect()
    assert {(r.before, r.word): r.n for r in counts} == plain and len(counts) == len(plain)


def test_differences_are_of_two_kneser_ney_probabilities():
    # Made-up counts: "bozzk" tells by itself, "vurn oskel" only together.
    entries = [(None, "bozzk", (30, 2), None), ("vurn", "oskel", (40, 1), (100, 300))]
    toxic, ordinary = toxicity.ClassTotals(100, 5_000), toxicity.ClassTotals(300, 15_000)
    model = toxicity.compare_models(entries, toxic, ordinary, {"bozzk": 20, "oskel": 50}, 40_000, 3.0)
    left = [1 - 29.25 / 5_000, 1 - 1.25 / 15_000]
    bozzk = [29.25 / 5_000 + left[0] * 20 / 40_000, 1.25 / 15_000 + left[1] * 20 / 40_000]
    free = [1 - 39.25 / 100, 1 - 0.25 / 300]
    oskel = [39.25 / 100 + free[0] * left[0] * 50 / 40_000, 0.25 / 300 + free[1] * left[1] * 50 / 40_000]
    log = lambda pair: math.log(pair[0] / pair[1])
    expected = [log(left), log(bozzk), log(left), log(oskel), log(left), log(free) + log(bozzk)]
    for text, terms in (("other bozzk vurn oskel", expected[:4]), ("vurn bozzk", [expected[4], expected[5]]), ("", [0.0])):
        assert model.compare(text.split()) == pytest.approx(sum(terms) / len(terms))
