import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from meterline.llm import packing
from tests.llm import rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_sequences(pieces, window=1024):
    """Sequences are gapless, and only those as long as a power of two are short. Returns the tokens of each source by sequence."""
    found = defaultdict(list)
    for p in pieces:
        found[p.sequence_id].append((p.offset, p.length, p.source))
    assert sorted(found) == list(range(len(found)))
    for parts in found.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= window and at & (at - 1) == 0
    return found


def test_every_token_lies_in_one_piece(spark):
    pieces = packing.pack(rows.documents(spark).repartition(3), (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()).collect()
    check_sequences(pieces)
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
    for (doc_id, *_), ids in zip(rows.DOCUMENTS, plain_ids([r[1] for r in rows.DOCUMENTS])):
        parts = sorted(by_doc.pop(doc_id), key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert not by_doc


def place_all(tokens, **options):
    """Sequence of every token of every queue, each queue cut at odd places."""
    plan, used, size = packing.schedule(tokens, **options), defaultdict(lambda: np.zeros(len(tokens), int)), defaultdict(int)
    for queue, n in enumerate(tokens):
        at, step = 0, 1
        while at < n:
            end = min(n, at + step)
            parts = np.concatenate([p for t in plan[queue] for p in t.pieces(at, end)], axis=1)
            assert parts[0, 0] == at and parts[1, -1] == end and (parts[0, 1:] == parts[1, :-1]).all()
            for a, b, sequence, _ in parts.T:
                used[int(sequence)][queue] += b - a
                size[int(sequence)] += b - a
            at, step = end, step * 3 % 70_001
    return plan, np.array([used[i] for i in range(len(used))]), [size[i] for i in range(len(size))]


def test_windows_hold_the_shares_of_all_tokens():
    tokens = [900_000, 30_011, 300_007, 5, 0, 600_000]
    plan, used, sizes = place_all(tokens)
    assert used.sum(0).tolist() == tokens and len(plan[0]) < 12
    assert sum(s != 1024 for s in sizes) <= 10
    # Over any 64 windows in a row, every source is within one turn and a bit of its share.
    runs = np.lib.stride_tricks.sliding_window_view(used[:1_700], 64, axis=0).sum(-1)
    assert np.abs(runs - 64 * 1024 * np.array(tokens) / sum(tokens)).max() < 2 * packing.LEAST_TURN + 64


def test_given_weights_hold_until_a_source_runs_dry():
    _, used, _ = place_all([500_000, 500_000, 500_000], weights=[2, 1, 1])
    early = used[:900].sum(0) / used[:900].sum()
    assert np.abs(early - [.5, .25, .25]).max() < .001
    assert used.sum(0).tolist() == [500_000] * 3
    _, used, _ = place_all([5_000, 5_000], weights=[0, 0], window=64)
    assert used.sum(0).tolist() == [5_000] * 2


def test_random_numbers_of_tokens():
    rng = np.random.default_rng(1)
    for _ in range(25):
        tokens = (10 ** rng.uniform(0, 6, rng.integers(1, 30))).astype(int).tolist()
        plan, used, sizes = place_all(tokens)
        assert used.sum(0).tolist() == tokens and max(map(len, plan)) < 60
        assert all(s & (s - 1) == 0 and s <= 1024 for s in sizes)


def test_checksums_and_empty_tables(spark, tmp_path):
    rows.documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    out = packing.pack_documents(spark, str(tmp_path)).collect()
    ids = {r[0]: i for r, i in zip(rows.DOCUMENTS, plain_ids([r[1] for r in rows.DOCUMENTS]))}
    assert {(p.doc_id, p.start, p.ids_crc32) for p in out} == {
        (p.doc_id, p.start, zlib.crc32(np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4"))) for p in out}
    empty = packing.pack(rows.documents(spark, []), (FOLDER / "byte_bpe_50k.tiktoken").read_bytes())
    assert empty.collect() == []
