"""Allow or block urls: by rules, and elsewhere by path templates.

A rule names a host with its subdomains and the start of a path. Urls that no
rule covers are judged by what rules say of similar urls. For each host a tree
of path templates is grown from the root: segments that labels say little of
become wildcards, and so do branches that are blocked about as often as their
parent. A template is
rejected if most of its labelled urls are blocked, smoothed by the same
template on all hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.llm.tables import ascii_lower, read, saved

Rule = tuple[str, str]  # verdict and host/path

RULES: tuple[Rule, ...] = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)


def url_parts(url: Column) -> dict[str, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), r"^[^?#]*", 0)
    return {"host": F.coalesce(ascii_lower(host), F.lit("")), "path": F.coalesce(path, F.lit(""))}


def longest_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def last_telling_level(urls: DataFrame, min_urls: int) -> int:
    """The deepest path level at which ``path_templates`` can keep a segment.

    Only there do labels tell segments of one host apart, or do urls without
    labels share a segment that labels on other hosts know.
    """
    segments = F.split("path", "/")
    found = saved(urls.select("host", "blocked", F.posexplode(segments).alias("level", "segment")).where("level > 0")
                  .groupBy("host", "level", "segment")
                  .agg(F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")), "segments")
    within = found.groupBy("host", "level").agg(
        F.count("*").alias("segments"), F.max("labelled").alias("most"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    across = found.groupBy("level", "segment").agg(F.sum("labelled").alias("labelled"), F.max(F.col("n") - F.col("labelled")).alias("most"))
    levels = (within.where((F.col("segments") > 1) & (F.col("most") >= min_urls) & (F.col("bad") > 0) & (F.col("bad") < F.col("labelled")))
              .select("level").union(across.where((F.col("labelled") >= min_urls) & (F.col("most") >= min_urls)).select("level")))
    return levels.agg(F.max("level")).first()[0] or 0


def path_templates(urls: DataFrame, min_urls: int = 5) -> DataFrame:
    """``urls`` (``host``, ``path``, ``blocked``: true, false or null) with
    ``template``, such as ``/en/*``.

    Segments are looked at level by level, as deep as any can be told apart;
    all others are wildcards. A segment stays as it is if at least
    ``min_urls`` labelled urls of its branch have it and its share of blocked
    urls differs from the branch's by more than two standard errors. In a
    branch without labels it stays if ``min_urls`` urls have it and as many
    labelled ones on all hosts, which then tell of it. Urls whose path has
    ended are not carried to the next level.
    """
    segments = F.split("path", "/")
    tree, ended = urls.withColumn("template", F.lit("")), []
    last = last_telling_level(urls, min_urls)
    for level in range(1, last + 1):
        ended.append(tree.where(F.size(segments) <= level))
        named = tree.where(F.size(segments) > level).withColumn("segment", F.get(segments, F.lit(level)))
        counts = [F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")]
        children = saved(named.groupBy("host", "template", "segment").agg(*counts), "branches")
        parents = children.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")))
        elsewhere = children.groupBy("template", "segment").agg(F.sum("labelled").alias("everywhere")).where(F.col("everywhere") >= min_urls)
        share = (F.col("all_bad") + 0.5) / (F.col("all_labelled") + 1)
        differs = F.abs(F.col("bad") / F.col("labelled") - share) > 2 * F.sqrt(share * (1 - share) / F.col("labelled"))
        own = F.when(F.col("all_labelled") == 0, F.col("n") >= min_urls).when(F.col("labelled") >= min_urls, differs)
        kept = (children.join(parents, ["host", "template"]).where(own).join(elsewhere, ["template", "segment"])
                .select("host", "template", "segment", F.lit(True).alias("own")))
        step = F.when(F.col("own"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        tree = saved(named.join(kept, ["host", "template", "segment"], "left")
                     .select(*urls.columns, F.concat("template", step).alias("template")), "templates")
    rest = F.repeat(F.lit("/*"), F.greatest(F.size(segments) - 1 - last, F.lit(0)))
    return reduce(DataFrame.union, ended, tree.withColumn("template", F.concat("template", rest)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], prior_urls: float = 5.0) -> DataFrame:
    """``pages`` (``url``) with ``host``, ``path``, ``rule``, ``template`` and
    ``verdict``, ``allow`` or ``block``.

    Columns of these names are replaced. ``rule`` is null where none fits;
    there a template is blocked if over half of its labelled urls are, counting
    ``prior_urls`` more with the template's share on all hosts, and those in
    turn with the share of all labelled urls. Without labels all is allowed.
    """
    rule, verdict = longest_rule(rules)
    parts = pages.select(F.struct("*").alias("page"), *(c.alias(name) for name, c in url_parts(F.col("url")).items()))
    ruled = parts.select("*", rule.alias("rule"), (verdict == "block").alias("blocked"))
    templates = path_templates(ruled)
    sums = [F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")]
    per_host = saved(templates.groupBy("host", "template").agg(*sums), "purity")
    overall = per_host.agg(F.sum("labelled"), F.sum("bad")).first()
    base = (overall[1] or 0) / (overall[0] or 1)
    everywhere = per_host.groupBy("template").agg(((F.sum("bad") + prior_urls * base) / (F.sum("labelled") + prior_urls)).alias("usual"))
    purity = per_host.join(everywhere, "template").select(
        "host", "template", ((F.col("bad") + prior_urls * F.col("usual")) / (F.col("labelled") + prior_urls) > 0.5).alias("rejected"))
    results = ["host", "path", "rule", "template", "verdict"]
    judged = templates.join(purity, ["host", "template"]).withColumn(
        "verdict", F.when(F.coalesce("blocked", "rejected"), "block").otherwise("allow"))
    return judged.select(*(F.col(f"page.`{c}`") for c in pages.columns if c.lower() not in results), *results)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the url of every row of ``pages``."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "template")
