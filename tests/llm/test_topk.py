import random

import numpy as np

from meterline.llm import topk


def plain_top(vectors, queries, k):
    out = set()
    for q, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != q and len(v) == len(query))
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def check(spark, vectors, queries, k=5, **more):
    schema = "vec_id bigint, vector array<bigint>"
    found = topk.top_k(spark.createDataFrame(vectors, schema), spark.createDataFrame(queries, schema), k, **more)
    usable = lambda rows: [(i, v) for i, v in rows if i is not None and v and None not in v]
    assert {tuple(r) for r in found.collect()} == plain_top(usable(vectors), usable(queries), k)


def test_best_rows_of_random_vectors(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-140, 140) for _ in range(9)]) for i in range(300)]
    check(spark, vectors, vectors[::11])
    check(spark, vectors, vectors[::11], queries_per_pass=10)


def test_ties_nulls_and_short_tables(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-1, 1) for _ in range(3)]) for i in range(200)]
    odd = [(500, None), (501, []), (502, [1, None, 1]), (503, [1, 2]), (504, [3, 4]), (None, [1, 1, 1]), (505, [0, 0, 0])]
    check(spark, vectors + odd, vectors[:20] + odd)
    check(spark, vectors[:3], vectors[:3])
    check(spark, [], [])


def test_wide_ranges_are_quantised(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.randint(-10**6, 10**6) for _ in range(4)]) for i in range(400)]
    check(spark, vectors, vectors[::40])


def test_sums_of_bitmaps():
    rng = np.random.default_rng(0)
    numbers = rng.integers(0, 2, (6, 4, 100))  # weight, bitmap, row
    weighted = {w: [topk._bitmaps(numbers[w] == 1)] for w in range(6)}
    slices = topk.add_slices(weighted, 2)
    values = sum(np.isin(np.arange(100), topk._rows(s)).astype(int) << b for b, s in enumerate(slices))
    assert (values == sum(numbers[w].sum(0) << w for w in range(6))).all()
