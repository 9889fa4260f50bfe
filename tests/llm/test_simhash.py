import random
import re

import xxhash

from meterline.llm import components, simhash
from tests.llm.rows import documents, table


def plain_fingerprint(text: str | None, k: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(tokens[i:i + k]) for i in range(len(tokens) - k + 1)] or ([" ".join(tokens)] if tokens else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    docs = documents(spark)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(prints)
    found = table(simhash.near_duplicate_groups(docs), "doc_id")
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == groups
    assert groups[7] == groups[9] == 6 and groups[3] == groups[20] == 1


def test_close_pairs_are_all_found(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        start = rng.getrandbits(64)
        values.add(start)
        for flips in (1, 2, 3, 4):
            for _ in range(3):
                values.add(start ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint bigint")
    for distance in (1, 3, 4):
        expected = {frozenset((signed(a), signed(b))) for a in values for b in values if 0 < (a ^ b).bit_count() <= distance}
        assert {frozenset(r) for r in simhash.close_pairs(prints, distance).collect()} == expected


def test_a_long_chain_is_one_component(spark):
    from meterline.llm.components import connected_components

    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)] + [(200, 200 + i) for i in range(1, 60)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {101: 100} | {200 + i: 200 for i in range(1, 60)}


def test_one_document_of_a_group_stays(spark):
    docs = documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = plain_groups({r.doc_id: plain_fingerprint(r.text) for r in docs.collect()})
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_no_table_of_documents_goes_through_the_driver(spark, monkeypatch):
    docs = documents(spark)
    plans = []
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    for module in (simhash, components):
        monkeypatch.setattr(module, "saved", lambda df, label, save=module.saved: plans.append(plan(df)) or save(df, label))
    plans.append(plan(simhash.drop_near_duplicates(docs)))
    assert sum("SortMergeJoin" in p for p in plans) > 3 and not any("Broadcast" in p for p in plans)
