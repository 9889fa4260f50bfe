import pytest

from meterline.llm import mixing
from tests.llm.rows import DOCUMENTS, documents


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = float(most * sizes[s]) if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 5}, {"a": 1, "B": 1000, "é": 30, "z": 0}, {"only": 10}, {"x": 0, "y": 0},
    {"s1": 10, "s2": 2000, "s3": 10, "s4": 10, "s5": 500, None: 1},
])
def test_targets_fill_by_weight(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, [(i, "w " * (i % 23), None, f"s{i % 4}" if i % 10 < 6 else "big") for i in range(3_000)])
    first = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert len(first) == 3_000 and first == {r.doc_id: r for r in mixing.mix(docs.repartition(5)).collect()}
    taken, target = {}, {}
    for r in first.values():
        assert r.size == r.doc_id % 23 and 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    assert taken == pytest.approx(target, abs=60)


def test_long_documents_do_not_end_small_sources(spark):
    docs = documents(spark, [(i, "w " * (3_000 if i % 10 == 0 else 20 + i), None, f"s{i % 3}") for i in range(60)]
                     + [(99, "w " * 50_000, None, "one"), *((i, "w " * 100, None, "one") for i in range(100, 300))])
    for seed in range(3):
        taken, target = {}, {}
        for r in mixing.mix(docs, seed=seed).collect():
            taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
            target[r.source] = r.target
        assert all(0.9 * target[s] < taken[s] <= target[s] + 1 for s in target if s != "one")
        assert taken["one"] <= target["one"] + 1


def test_odd_documents(spark):
    rows = mixing.mix(documents(spark)).collect()
    assert sorted(r.doc_id for r in rows) == [r[0] for r in DOCUMENTS]
    assert all(r.size == len((t or "").split()) for r in rows for i, t, *_ in DOCUMENTS if i == r.doc_id)
    assert mixing.mix(documents(spark, [])).count() == 0
    twins = mixing.mix(documents(spark, [(1, "a b", None, "s")] * 4)).collect()
    assert sum(r.copies for r in twins) == 6


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark).withColumnRenamed("lang", "copies")
    mixed = mixing.mixed_documents(docs)
    assert set(mixed.columns) == set(docs.columns) and mixed.schema["copies"].dataType.typeName() == "long"
