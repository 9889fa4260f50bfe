import random

from pyspark.sql import functions as F

from meterline.llm import decontamination as D
from tests.llm.rows import BASE, DOCUMENTS, documents, table


def plain_hits(text, items, window=10):
    tokens, hit, found = D.words(text), set(), set()
    for item, passage in items:
        want = D.words(passage)
        size = min(window, len(want))
        for i in range(len(want) - size + 1 if want else 0):
            for at in range(len(tokens) - size + 1):
                if tokens[at:at + size] == want[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(tokens), len(hit), {str(i) for i in found if i is not None}


ITEMS = [(1, " ".join(BASE.split()[50:75])), (2, "Two!"), (2, "c d a"), (3, None), (4, "..."), (None, "my own line"),
         (5, " ".join(BASE.split()[60:70])), (6, "nowhere to be found in any of these documents at all, ever")]


def test_every_occurrence_is_found(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for per_pass in (200_000, 5):
        found = table(D.find_contamination(documents(spark), benchmark, strings_per_pass=per_pass), "doc_id")
        for doc_id, text, *_ in DOCUMENTS:
            r = found[doc_id]
            assert (r["n_words"], r["n_hit"], set(r["hit_items"])) == plain_hits(text, ITEMS), doc_id


def test_search_on_few_distinct_words():
    rng = random.Random(5)
    for length in (1, 2, 3, 10):
        text = [rng.choice([b"a", b"b"]) for _ in range(400)]
        strings = {tuple(text[i:i + length]) for i in rng.sample(range(380), 5)} | {tuple(rng.choice([b"a", b"b"]) for _ in range(length))}
        expected = [(i, tuple(text[i:i + length])) for i in range(400 - length + 1) if tuple(text[i:i + length]) in strings]
        assert list(D.WuManber(strings, length).find(text)) == expected


def test_contaminated_documents_go(spark):
    docs = documents(spark).withColumn("N_HIT", F.lit("kept?"))
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    kept = D.drop_contaminated(docs.drop("N_HIT"), benchmark)
    assert kept.columns == docs.columns[:-1]
    assert {r.doc_id for r in kept.collect()} == {i for i, t, *_ in DOCUMENTS if not plain_hits(t, ITEMS)[1]}
    assert D.find_contamination(docs, benchmark).where("n_hit > 0").count() > 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert D.find_contamination(documents(spark), none).where("n_hit = 0").count() == len(DOCUMENTS)
    assert D.find_contamination(documents(spark, []), none).count() == 0
