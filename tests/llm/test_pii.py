import random
import re
from collections import defaultdict

from meterline.llm import pii
from tests.llm.rows import documents, table

# Invented identifiers among odd ones that only look alike.
TEXTS = [
    None, "", "mail a.b@c-d.example.org. and x@y, @z.com a@b.c_d@e.f", "é 10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8 1.2.3 00001.02.3.4 999999999999.1.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 0000000000000, 4 1 1", "+1 (555) 555-0100, +49 30 123, ++1.2.3.4.5.6.7.8.9 +123456789012345678",
    "4111111111111111 4111111111111111", "\U0001F600 é +44 20 7946 0958\n5500005555555559", "a@b" + ".c" * 5_000, "1" * 50_000, "x" * 50_000, "1 " * 9_000,
]


def plain(text):
    text = text or ""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return {kind: [(m.start(), m.end()) for m in re.finditer(p, text) if ok(m[0])] for kind, (p, ok) in rules.items()}


def test_forms_are_found_as_written(spark):
    # The plain email pattern takes very long on long runs, so those are left to the fixed results below.
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(TEXTS)])
    found = table(pii.find_personal_data(docs), "doc_id")
    for i, text in enumerate(TEXTS):
        spans = {kind: [(s["start"], s["stop"]) for s in found[i][kind]] for kind in pii.FORMS}
        if len(text or "") < 40_000:
            assert spans == plain(text), text
        else:
            assert not any(spans.values())


def test_patterns_of_known_data_reveal_unknown_data(spark):
    texts = [f"write to member number +1 555 555 01{i:02d} today" for i in range(30)]
    texts += ["the member number 12-34-56-78x is new", "order code 1234567 shipped"]
    found = table(pii.find_personal_data(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])), "doc_id")
    assert [s["found"] for s in found[30]["other"]] == ["12-34-56-78x"]
    assert not found[31]["other"] and not found[0]["other"]


def others(spark, texts):
    found = table(pii.find_personal_data(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])), "doc_id")
    return {s["found"] for row in found.values() for s in row["other"]}


def test_any_number_of_unknown_identifiers_is_found(spark):
    seeds = [f"the member number +1 555 555 01{i:02d} today" for i in range(30)]
    for n in (3, 40):
        ids = {f"{i} {7 * i} XK{i}" for i in range(100, 100 + n)}
        assert others(spark, seeds + [f"Member  NUMBER {i}, she said" for i in ids]) == ids


def test_found_identifiers_lead_to_further_patterns(spark):
    texts = [f"the member number +1 555 555 01{i:02d} today" for i in range(30)]
    texts += [f"{words} ID{i}. So" for i in range(12) for words in ("a member number", "our client ref")]
    texts += ["our client ref 90210 alone", "our client ref 5 6 7 alone"]
    # Years stand after many words, "member number" among them once, and are no identifiers.
    texts += [f"{word} in {year}" for word in ("built", "sold", "born", "moved", "since") for year in range(1990, 2000)] + ["a member number 1990"]
    found = others(spark, texts)
    assert found == {f"ID{i}" for i in range(12)} | {"90210", "5 6 7", "1990"}


def plain_patterns(places, min_score=0.8, rounds=200):
    """Scores by plain loops over sets."""
    seeds = {i for _, i, seed in places if seed}
    by_pattern, by_instance = defaultdict(set), defaultdict(set)
    for pattern, instance, _ in places:
        if pattern:
            by_pattern[pattern].add(instance)
            by_instance[instance].add(pattern)
    score = dict.fromkeys(by_pattern, 0.0)
    heard = {p: [i for i in found if i in seeds or len(by_instance[i]) > 1] for p, found in by_pattern.items()}
    able = {p for p, found in heard.items() if len(found) >= min_score * (len(found) + 1)}
    for _ in range(rounds):
        score = {p: sum(1 if i in seeds else sum(score[q] for q in by_instance[i] - {p}) / (len(by_instance[i]) - 1) for i in heard[p])
                 / (len(heard[p]) + 1) if p in able else 0.0 for p in by_pattern}
    return {p: s for p, s in score.items() if s >= min_score}


def test_scores_equal_plain_loops(spark):
    rng = random.Random(3)
    places = [(f"p{min(rng.randrange(12), rng.randrange(12))}", f"i{rng.randrange(90)}") for _ in range(400)] + [("", "i1"), ("", "i2")]
    places = [(p, i, int(i[1:]) < 55) for p, i in places]
    places += [(f"q{n % 2}", f"x{n}", False) for n in range(9)] + [("p0", f"x{n}", False) for n in range(9)]
    found = pii.trusted_patterns(spark.createDataFrame(places, "pattern string, instance string, seed boolean"), 0.55, 1e-7)
    expected = plain_patterns(places, 0.55)
    assert expected and {r.pattern: round(r.score, 4) for r in found.collect()} == {p: round(s, 4) for p, s in expected.items()}


def test_no_documents(spark):
    assert pii.find_personal_data(documents(spark, [])).count() == 0
