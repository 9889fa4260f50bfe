import hashlib
from collections import defaultdict

import numpy as np
import pytest

from meterline.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """K-means one point at a time, on plain lists of ``(id, vector)``."""
    vectors = sorted(vectors)
    width = len(vectors[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books, out = [], defaultdict(list)
    for p in range(parts):
        book = [list(cut(v, p)) for _, v in vectors[:entries]]
        nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
        for _ in range(rounds):
            near = defaultdict(list)
            for _, v in vectors:
                near[nearest(cut(v, p))[1]].append(cut(v, p))
            for i, group in near.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
        for row, (_, v) in enumerate(vectors):
            out[row].append(nearest(cut(v, p)))
        books.append(book)
    return sorted((i, [c for _, c in found], sum(e for e, _ in found)) for (i, _), found in zip(vectors, out.values())), books


def check(spark, vectors, monkeypatch=None, **more):
    df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>").selectExpr("*", "'kept' as other", "1 as CODES")
    coded, books = vector_codes.encode(df, **more)
    assert coded.columns == ["vec_id", "other", "codes", "error"]
    expected, expected_books = plain_codes([(i, v) for i, v in vectors if v and None not in v and len(v) == len(vectors[0][1])], **more)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == expected


def test_codes_equal_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (7, 6))
    vectors = [(i, (centres[i % 7] + rng.integers(-40, 40, 6)).tolist()) for i in range(700)]
    check(spark, vectors, parts=2, entries=16, rounds=3)


def test_ties_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-2, 2, 4).tolist()) for i in range(300)] + [(i, [1, 1, 1, 1]) for i in range(300, 500)]
    odd = [(900, None), (901, []), (902, [1, None, 1, 1]), (903, [1, 2])]
    check(spark, vectors + odd, parts=4, entries=9, rounds=2)
    check(spark, vectors[:3], parts=1, entries=9, rounds=2)


def test_balls_hold_their_points_and_split_the_work():
    rng = np.random.default_rng(6)
    centres = rng.integers(-3_000, 3_000, (20, 3))
    points = centres[rng.integers(0, 20, 5_000)] + rng.integers(-9, 9, (5_000, 3))
    tree = vector_codes.BallTree.build(points)
    assert (tree.points == points[tree.order]).all() and sorted(tree.order) == list(range(5_000))
    for start, end, centre, radius, total in zip(tree.start, tree.end, tree.centre, tree.radius, tree.total):
        assert np.sqrt(((tree.points[start:end] - centre) ** 2).sum(1)).max() <= radius + 1e-9
        assert (tree.points[start:end].sum(0) == total).all()
    whole = sum(int((tree.end[b] - tree.start[b]).sum()) for b, _, d in tree.owned(centres) if d is None)
    assert whole > 4_500


def test_empty_tables_and_uneven_parts(spark):
    schema = "vec_id bigint, vector array<bigint>"
    coded, books = vector_codes.encode(spark.createDataFrame([], schema))
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.encode(spark.createDataFrame([(1, [1, 2, 3])], schema))


def test_registered_columns(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(0, .2, 8).astype("f4").tolist(), [None, 1, 2][i % 3]) for i in range(40)] + [(90, None, 1)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = [(i, [int(np.floor(x * 1024)) for x in v]) for i, v, _ in rows[:40]]
    expected, books = plain_codes(steps, 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = defaultdict(int)
    for i, _, error in expected:
        by_label[i % 3] += error
    assert sorted(map(tuple, vector_codes.encode_embeddings(spark, str(tmp_path)).collect())) == [
        (i, bytes(codes).hex(), error, by_label[i % 3], digest) for i, codes, error in expected]
