import random

from meterline.llm import url_filter
from tests.llm.rows import table

URLS = {
    None: ("", "", None), "": ("", "", None), "no scheme/": ("", "", None), "http://": ("", "", None),
    "HTTP://WWW.Example.ORG/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/"), "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "x://a.com/fr/://b": ("a.com", "/fr/://b", "com/fr/"), "http://a.com?/fr/": ("a.com", "", None), "http://org": ("org", "", None),
    "http://a.com#/de/": ("a.com", "", None), "http://com/de/é": ("com", "/de/é", "com/de/"), "//a.com/de/": ("", "", None),
}


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id bigint, url string, Template string")
    found = table(url_filter.judge_urls(pages, url_filter.RULES), "page_id")
    verdicts = {rule: says for says, rule in url_filter.RULES}
    for i, (url, (host, path, rule)) in enumerate(URLS.items()):
        r = found[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), url
        assert r["verdict"] == verdicts[rule] if rule else r["verdict"] in ("allow", "block")


def test_templates_follow_labelled_neighbours(spark):
    rules = (("block", "a.net/shop/1"), ("allow", "a.net/news/"), ("block", "b.net/shop/"))
    urls = [f"http://a.net/{part}/{n}" for part in ("shop", "news") for n in range(100, 300)] + [f"http://b.net/shop/{n}" for n in range(50)]
    urls += ["http://c.net/shop/7", "http://a.net/shop/999"] + [f"http://c.net/news/{n}" for n in range(9)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = table(url_filter.judge_urls(pages, rules), "url")
    assert found["http://a.net/shop/999"]["verdict"] == "block" and found["http://a.net/shop/999"]["template"] == "/shop/*"
    assert found["http://c.net/news/3"]["verdict"] == "allow"
    assert len(found) == len(urls)


def test_small_and_deep_sections_are_told_apart(spark):
    rules = (("block", "a.net/s7/1"), ("block", "b.net/v/w/x/y/bad/1"), *(("allow", f"a.net/s{i}/1") for i in range(100) if i != 7), ("allow", "b.net/v/w/x/y/good/1"))
    urls = [f"http://a.net/s{i}/{n}" for i in range(100) for n in range(10, 30)]
    urls += [f"http://b.net/v/w/x/y/{part}/{n}" for part in ("good", "bad") for n in range(10, 30)]
    found = table(url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules), "url")
    assert {u for u in urls if found[u]["verdict"] == "block"} == {u for u in urls if "/s7/" in u or "/bad/" in u}


def plain_templates(urls, min_urls=5):
    """Templates of (host, path, blocked) by the stated rule, level by level."""
    parts = [(host, path.split("/")[1:], blocked) for host, path, blocked in urls]
    names = [""] * len(urls)
    for level in range(max(len(p) for _, p, _ in parts)):
        branches, everywhere = {}, {}
        for (host, path, blocked), name in zip(parts, names):
            if len(path) > level:
                branches.setdefault((host, name), []).append((path[level], blocked))
                everywhere[name, path[level]] = everywhere.get((name, path[level]), 0) + (blocked is not None)
        for i, (host, path, _) in enumerate(parts):
            if len(path) > level:
                branch = branches[host, names[i]]
                labels = [b for _, b in branch if b is not None]
                own = [b for s, b in branch if s == path[level]]
                marked = [b for b in own if b is not None]
                share = (sum(labels) + 0.5) / (len(labels) + 1)
                keep = (len(own) >= min_urls if not labels else len(marked) >= min_urls
                        and abs(sum(marked) / len(marked) - share) > 2 * (share * (1 - share) / len(marked)) ** 0.5)
                keep = keep and everywhere[names[i], path[level]] >= min_urls
                names[i] += "/" + (path[level] if keep else "*")
    return names


def test_templates_equal_a_plain_version(spark):
    rng = random.Random(4)
    urls = []
    for n in range(600):
        host, path = rng.choice("abc"), [rng.choice("pqr"), rng.choice("st"), *(rng.choice("uvw1234567") for _ in range(rng.randrange(4)))]
        blocked = None if host == "c" or rng.random() < 0.3 else rng.random() < (0.9 if path[0] == "p" or path[1:3] == ["s", "u"] else 0.1)
        urls.append((host, "/" + "/".join(path) if n % 50 else "", blocked))
    rows = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "id int, host string, path string, blocked boolean")
    found = {r.id: r.template for r in url_filter.path_templates(rows).collect()}
    assert [found[i] for i in range(len(urls))] == plain_templates(urls)
    assert len(set(found.values())) > 10


def test_deep_paths_without_labels_take_no_levels(spark):
    deep = [("a", "/" + "/".join(f"x{i}" for i in range(40)), blocked) for blocked in (None, True, True, False, True, True)]
    assert url_filter.last_telling_level(spark.createDataFrame(deep, "host string, path string, blocked boolean"), 5) == 0


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), url_filter.RULES).count() == 0
