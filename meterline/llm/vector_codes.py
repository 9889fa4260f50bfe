"""Compression of vectors to short codes: each part of a vector becomes the index
of its nearest codebook entry, and the codebooks are fitted by k-means.

The work per round is cut by metric trees over the parts. Each block of vectors
gets one tree per part, built once from the middle outward: an anchors hierarchy
deals the points to about as many anchors as the root of their number, each
anchor's points are split further in the same way, and anchors are merged upward
into larger balls. A ball caches the number and the sum of its points. In a round,
a ball inherits the entries that may be nearest to some point of the ball around
it, and drops those that a nearer entry rules out. A ball with one entry left is
wholly owned: its cached sum is added without a look at its points.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.llm.arrays import lists, matrix, table_total
from meterline.llm.tables import read, saved, without_columns

BLOCK_ROWS = 1 << 13
LEAF_POINTS = 48
# Distances are computed exactly: sums of squares stay below 2**53.
LARGEST = 1 << 22


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all others."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ others.T + (others ** 2).sum(1), 0)


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Deal points to about sqrt(n) anchors, the nearest one each. Every new
    anchor is the point farthest from its own; by the triangle inequality it can
    only take points that are at least half as far from theirs as it is."""
    wanted = max(2, round(len(points) ** 0.5))
    pivots, owner = [0], np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) < wanted:
        new = int(away.argmax())
        if away[new] == 0:
            break
        between = np.sqrt(((points[pivots] - points[new]) ** 2).sum(1))
        open_ = np.flatnonzero(away * 2 >= between[owner])
        distance = np.sqrt(((points[open_] - points[new]) ** 2).sum(1))
        taken = distance < away[open_]
        owner[open_[taken]], away[open_[taken]] = len(pivots), distance[taken]
        pivots.append(new)
    return [found for i in range(len(pivots)) if len(found := np.flatnonzero(owner == i))]


class BallTree:
    """Points of one block and part, with nested balls over them.

    ``order`` lists the points so that each ball holds a run of it, from
    ``start`` to ``end``; ``children`` names a ball's two parts, or -1.
    """

    FIELDS = ("points", "order", "start", "end", "children", "centre", "radius", "total")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        order, children, spans, at = [], [], [], 0
        # Leaves are laid out from left to right, so that every ball is one run.
        stack = [(_nested(points.astype(float), np.arange(len(points))), None)]
        while stack:
            node, parent = stack.pop()
            me = len(children)
            children.append([-1, -1])
            spans.append([at, at])
            if parent is not None:
                children[parent][children[parent][0] >= 0] = me
            if isinstance(node, tuple):
                stack += [(node[1], me), (node[0], me)]
            else:
                order.append(node)
                at += len(node)
                spans[me][1] = at
        children = np.array(children)
        for me in range(len(children) - 1, -1, -1):
            if children[me, 0] >= 0:
                spans[me][1] = spans[children[me, 1]][1]
        order, (start, end) = np.concatenate(order), np.array(spans).T
        laid = points[order]
        sums = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(laid, axis=0, dtype=np.int64)])
        total = sums[end] - sums[start]
        centre = total / (end - start)[:, None]
        radius = np.array([np.sqrt(((laid[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(start, end, centre)])
        return cls(points=laid.astype(np.int32), order=order.astype(np.int32), start=start, end=end, children=children,
                   centre=centre, radius=radius, total=total)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        with np.load(io.BytesIO(data)) as fields:
            return cls(**fields)

    def owned(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """All points with their nearest of ``entries`` (ties: the first), as
        ``(balls, entry of each, None)`` for wholly owned balls and as
        ``(ball, entry of each point, squared distances)`` for the others."""
        entries = entries.astype(float)
        between = np.sqrt(_distances(entries, entries))
        sizes = (entries ** 2).sum(1)
        # An entry equal to an earlier one never wins a tie.
        first = np.unique(entries, axis=0, return_index=True)[1]
        balls, alive = np.array([0]), np.zeros((1, len(entries)), bool)
        alive[0, first] = True
        while len(balls):
            distance = np.where(alive, _distances(self.centre[balls], entries), np.inf)
            nearest = distance.argmin(1)
            least = distance[np.arange(len(balls)), nearest]
            # Beyond this, the plane halfway between two entries misses the ball.
            reach = 2 * self.radius[balls][:, None] * between[nearest] + 1e-6 * (1 + least[:, None] + between[nearest] ** 2)
            alive &= distance - least[:, None] <= reach
            single = alive.sum(1) == 1
            if single.any():
                yield balls[single], nearest[single], None
            leaf = ~single & (self.children[balls, 0] < 0)
            for ball, left in zip(balls[leaf], alive[leaf]):
                left = np.flatnonzero(left)
                points = self.points[self.start[ball]:self.end[ball]].astype(float)
                scores = sizes[left] - 2 * points @ entries[left].T
                best = scores.argmin(1)
                yield ball, left[best], scores[np.arange(len(points)), best] + (points ** 2).sum(1)
            inner = ~single & ~leaf
            balls, alive = self.children[balls[inner]].reshape(-1), np.repeat(alive[inner], 2, axis=0)

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of the points nearest to it and, last, their number."""
        out = np.zeros((len(entries), self.points.shape[1] + 1), np.int64)
        for ball, entry, distances in self.owned(entries):
            if distances is None:
                np.add.at(out, entry, np.column_stack([self.total[ball], self.end[ball] - self.start[ball]]))
            else:
                points = self.points[self.start[ball]:self.end[ball]]
                np.add.at(out, entry, np.column_stack([points, np.ones(len(points), np.int64)]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and squared distance, in the order of the input."""
        entry, error = np.zeros(len(self.order), np.int64), np.zeros(len(self.order), np.int64)
        for balls, nearest, distances in self.owned(entries):
            if distances is None:
                for ball, one in zip(balls, nearest):
                    run = slice(self.start[ball], self.end[ball])
                    entry[run] = one
                    error[run] = ((self.points[run] - entries[one]) ** 2).sum(1)
            else:
                run = slice(self.start[balls], self.end[balls])
                entry[run], error[run] = nearest, distances
        back = np.empty(len(self.order), np.int64)
        back[self.order] = np.arange(len(self.order))
        return entry[back], error[back]


def _nested(points: np.ndarray, members: np.ndarray) -> tuple | np.ndarray:
    """Nested pairs of point sets: small or equal ones as they are, others by
    their anchors, the pair with the smallest ball around it merged first."""
    if len(members) <= LEAF_POINTS or not np.ptp(points[members], axis=0).any():
        return members
    groups = [members[g] for g in _anchors(points[members])]
    nodes = [_nested(points, g) for g in groups]
    counts = np.array([len(g) for g in groups], float)
    centres = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])

    def spans(i: int) -> np.ndarray:
        """The radius of a ball around ball ``i`` and each other one."""
        apart = np.sqrt(((centres - centres[i]) ** 2).sum(1))
        return np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))

    size = np.array([spans(i) for i in range(len(nodes))])
    np.fill_diagonal(size, np.inf)
    for _ in range(len(nodes) - 1):
        i, j = np.unravel_index(size.argmin(), size.shape)
        nodes[i] = (nodes[i], nodes[j])
        centre = (centres[i] * counts[i] + centres[j] * counts[j]) / (counts[i] + counts[j])
        radii[i] = max(np.linalg.norm(centres[k] - centre) + radii[k] for k in (i, j))
        centres[i], counts[i] = centre, counts[i] + counts[j]
        gone = np.isinf(size[i]) & (np.arange(len(size)) != i)
        merged = np.where(gone, np.inf, spans(i))
        size[i], size[:, i] = merged, merged
        size[j], size[:, j] = np.inf, np.inf
        size[i, i] = np.inf
    return nodes[i]


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    """The rows whose ``vector`` has no null and the commonest length (of equally common ones the smallest)."""
    whole = vectors.where(F.size("vector") > 0).where(F.forall("vector", lambda x: x.isNotNull()))
    found = whole.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).orderBy(F.desc("rows"), "length").first()
    if found and found["length"] % parts:
        raise ValueError(f"vectors of {found['length']} components cannot be cut into {parts} equal parts")
    if found and found["largest"] > LARGEST:
        raise ValueError(f"components must lie between -{LARGEST} and {LARGEST}")
    return whole.where(F.size("vector") == (found["length"] if found else 0))


def _blocks(table: DataFrame, parts: int) -> DataFrame:
    """``table`` in blocks: ``rows``, its columns other than ``vector`` in Arrow's
    format, and ``trees``, one for each part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _of_size(batches, BLOCK_ROWS):
            points = matrix(block.column("vector"))
            trees = [BallTree.build(p).to_bytes() for p in np.split(points, parts, axis=1)]
            rows = pa.BufferOutputStream()
            other = block.drop_columns(["vector"])
            with pa.ipc.new_stream(rows, other.schema) as writer:
                writer.write_table(other)
            yield pa.RecordBatch.from_arrays([pa.array([rows.getvalue().to_pybytes()]), pa.array([trees])], ["rows", "trees"])

    return table.mapInArrow(build, StructType([StructField("rows", BinaryType()), StructField("trees", ArrayType(BinaryType()))]))


def _of_size(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        while waiting.num_rows >= rows:
            yield waiting.slice(0, rows).combine_chunks()
            waiting = waiting.slice(rows)
    if waiting is not None and waiting.num_rows:
        yield waiting.combine_chunks()


def encode(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and code them.

    ``vectors`` has ``vec_id``, ``vector`` (array of bigint) and any other
    columns. Returns its usable rows with ``codes`` (one index for each part) and
    ``error`` (the squared distances that coding leaves, summed over the parts),
    in place of ``vector`` and of columns of these names; and the codebooks, an array by part, entry and
    component. Rows without a vector, with a null in it or of another length than
    most take no part. Equal rows count one by one.

    A codebook starts as the parts of the ``entries`` smallest ``vec_id`` (rows
    without one come last). Each of the ``rounds`` moves every entry to the mean,
    rounded down, of the parts nearest to it; ties go to the smaller index, and
    entries nearest to none stay.
    """
    table = saved(without_columns(_usable(vectors, parts), ["codes", "error"]), "vectors")
    first = table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    kept = StructType([f for f in table.schema if f.name != "vector"])
    result = StructType(kept.fields + [StructField("codes", ArrayType(LongType())), StructField("error", LongType())])
    if not first:
        return table.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(np.array([r[0] for r in first], np.int64), parts, axis=1))
    blocks = saved(_blocks(table, parts), "blocks")

    def trees(batch: pa.RecordBatch) -> Iterator[list[BallTree]]:
        for row in batch.column("trees"):
            yield [BallTree.from_bytes(t.as_py()) for t in row.values]

    for _ in range(rounds):
        sums = table_total(blocks, lambda batch: sum(np.stack([t.entry_sums(b) for t, b in zip(block, books)]) for block in trees(batch)),
                           (*books.shape[:2], books.shape[2] + 1), np.int64)
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)

    names = to_arrow_schema(result).names

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch.column("rows"), trees(batch)):
                found = [t.codes(b) for t, b in zip(block, books)]
                columns = pa.ipc.open_stream(rows.as_py()).read_all().combine_chunks().columns
                columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
                codes = lists(np.column_stack([c for c, _ in found]))
                yield pa.RecordBatch.from_arrays([*columns, codes, pa.array(sum(e for _, e in found))], names)

    return blocks.mapInArrow(code, result), books


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, in steps of 1/1024, with the error of each and of its label."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = read(spark, folder, "embeddings").where(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    coded, books = encode(steps)
    coded = saved(coded, "codes")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
                    "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
