import re

import numpy as np

from meterline.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines
from tests.llm.rows import DOCUMENTS, documents, table


def plain_cleaning(rows, indexed=None):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for doc_id, text in indexed or rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < 10 or not any(h < doc_id for h in holders.get(key(x), ()))]
        out[doc_id] = ("\n".join(keep), len(lines), len(lines) - len(keep))
    return out


def cleaned(docs, index):
    return {i: (r["text"], r["n_lines"], r["n_dropped"]) for i, r in table(drop_repeated_lines(docs, index), "doc_id").items()}


def test_repeated_lines_stay_in_the_first_document_only(spark):
    docs = documents(spark)
    rows = [r[:2] for r in DOCUMENTS]
    assert cleaned(docs, LineIndex.empty(spark, shards=3).insert(docs)) == plain_cleaning(rows)


def test_documents_come_and_go(spark):
    docs, rows = documents(spark), [r[:2] for r in DOCUMENTS]
    index = LineIndex.empty(spark, shards=2).insert(docs.where("doc_id % 2 = 0")).insert(docs.where("doc_id % 2 = 1")).insert(docs)
    assert cleaned(docs, index) == plain_cleaning(rows)
    index = index.delete(docs.where("doc_id in (6, 11, 12)").select("doc_id"))
    left = [r for r in rows if r[0] not in (6, 11, 12)]
    assert cleaned(docs.where("doc_id not in (6, 11, 12)"), index) == plain_cleaning(left)
    assert index.delete(docs.select("doc_id")).counts.count() == 0


def test_filter_never_misses_a_member():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-2**63, 2**63, 20_000)
    members = CuckooFilter.for_size(10_000)
    assert members.add(hashes[:10_000]) and members.holds(hashes[:10_000]).all()
    assert members.holds(hashes[10_000:]).mean() < 0.002
    members.remove(hashes[:5_000])
    again = CuckooFilter.from_bytes(members.to_bytes())
    assert again.holds(hashes[5_000:10_000]).all() and again.holds(hashes[:5_000]).mean() < 0.002
    assert not CuckooFilter.for_size(1).add(hashes)


def test_full_filters_are_built_anew(spark):
    lines = "\n".join(f"a line with the number {i}" for i in range(300))
    docs = documents(spark, [(1, lines, None, None), (2, lines, None, None)])
    few = documents(spark, [(3, lines[:60], None, None), (4, lines[:60], None, None)])
    index = LineIndex.empty(spark, shards=1).insert(few).insert(docs)
    assert index.filters.first().members >= 300
    assert cleaned(docs, index)[2] == ("", 300, 300)


def test_filters_become_more_as_lines_do(spark):
    rows = [(i, "\n".join(f"a line with the number {j}" for j in range(i, i + 40)), None, None) for i in range(0, 400, 10)]
    docs = documents(spark, rows).selectExpr("*", "1 as _id", "'x' as row", "2 as kept", "3 as N_lines")
    index = LineIndex.empty(spark, shards=2, lines_per_filter=50).insert(docs.where("doc_id < 50")).insert(docs)
    assert index.shards == 16 and index.filters.count() == 16
    assert cleaned(docs, index) == plain_cleaning([r[:2] for r in rows])
    assert drop_repeated_lines(docs, index).columns == ["doc_id", "lang", "source", "n_chars", "_id", "row", "kept", "text", "n_lines", "n_dropped"]


def test_no_documents_and_no_ids(spark):
    none = documents(spark, [])
    assert drop_repeated_lines(none, LineIndex.empty(spark).insert(none)).count() == 0
    docs = documents(spark, [(None, "a line that is long enough", None, None), (1, "a line that is long enough", None, None), (None, None, None, None)])
    assert {(r.doc_id, r.text, r.n_dropped) for r in drop_repeated_lines(docs, LineIndex.empty(spark).insert(docs)).collect()} == {
        (None, "a line that is long enough", 0), (1, "a line that is long enough", 0), (None, "", 0)}
