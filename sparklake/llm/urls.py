"""Filtering of page addresses by rules and by what addresses look like.

Rules allow or block a host with its subdomains below a path.  For pages that
no rule covers, each host's paths are generalised into a tree of templates:
rare segments become the wildcard ``*``, branches whose labelled pages look
alike merge into ``+``, and a template is rejected if enough of its pages are
labelled and most of those are blocked.  A few labelled segments say nothing
about the many rare ones beside them, so they leave ``*`` for ``+``.
Labels are the verdicts of the rules.  A template is split further as long as
it holds pages both with and without a label; a round of work splits all of them
at the next segment in which their paths differ.  The tree is built from counts of
generalised paths, so a host with a third of all pages is a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm.common import folder, saved
from sparklake.sources.tables import read_table

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
SHARE = 0.02  # a segment with less of its branch's pages is variable
PRIOR, WEIGHT = 0.1, 5.0  # blocked share that a template without labels has, and the labels it is worth
FAIR = 0.25  # share that must be labelled before labels speak for the rest
ALIKE = 2.0  # standard errors within which two blocked shares count as alike
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of an address; both empty
    without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        domain, below = text[: text.index("/")], text[text.index("/"):]
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(below))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def template_verdicts(paths: DataFrame, path: str) -> DataFrame:
    """``host``, ``shape`` and whether the template is ``rejected``, from
    ``host``, ``shape`` (generalised segments) and ``label`` (blocked: 1,
    allowed: 0, unknown: null)."""
    shapes = paths.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("label").alias("known"), F.sum(F.coalesce("label", F.lit(0))).alias("blocked"))
    nodes, settled = shapes.withColumns({"template": F.lit(""), "rest": F.col("shape")}), []
    rejected = ((F.col("all_blocked") + PRIOR * WEIGHT) / (F.col("all_known") + WEIGHT) > 0.5) & (F.col("all_known") >= FAIR * F.col("all_pages"))
    # all paths below a template agree up to the segment where the first and the last in order differ
    parts = F.array_position(F.transform(F.arrays_zip("low", "high"), lambda z: ~z["low"].eqNullSafe(z["high"])), True)
    while True:
        whole = nodes.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "known", "blocked")], F.min("rest").alias("low"), F.max("rest").alias("high"))
        # only where some pages have labels and others wait for them does a finer template matter
        splits = (F.col("all_known") > 0) & (F.col("all_known") < F.col("all_pages")) & (F.col("parts") > 0)
        whole = whole.withColumn("parts", parts.cast("int")).withColumn("splits", splits)
        told = saved(nodes.join(whole, ["host", "template"]), f"{path}/{len(settled)}")
        settled.append(told.where("not splits").select("host", "shape", "template", rejected.alias("rejected")))
        nodes = told.where("splits")
        if nodes.isEmpty():
            return reduce(DataFrame.union, settled)
        same = F.array_join(F.transform(F.slice("low", 1, F.col("parts") - 1), lambda s: F.concat(F.lit("/"), s)), "")
        nodes = nodes.withColumns({
            "template": F.concat("template", same), "segment": F.coalesce(F.get("rest", F.col("parts") - 1), F.lit("")),
            "rest": F.slice("rest", F.col("parts") + 1, F.greatest(F.size("rest"), F.lit(1)))})
        branches = nodes.groupBy("host", "template", "segment", "all_pages", "all_known", "all_blocked").agg(*[F.sum(c).alias(c) for c in ("pages", "known", "blocked")])
        branches = branches.withColumn("rare", F.col("pages") < SHARE * F.col("all_pages"))
        # rare segments count once each here, however many pages they have
        tails = branches.where("rare").groupBy("host", "template").agg((F.count_if(F.col("known") > 0) - WEIGHT >= FAIR * F.count("*")).alias("spoken"))
        branches = branches.join(tails, ["host", "template"], "left")
        # the other branches' blocked share, and how far this one may stray from it
        rest = F.col("all_known") - F.col("known")
        pooled = F.col("all_blocked") / F.greatest("all_known", F.lit(1))
        apart = F.abs(F.col("blocked") / F.greatest("known", F.lit(1)) - (F.col("all_blocked") - F.col("blocked")) / F.greatest(rest, F.lit(1)))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("known", F.lit(1)) + 1 / F.greatest(rest, F.lit(1))))
        alike = (F.col("known") > 0) & (rest > 0) & (apart <= ALIKE * error)
        name = F.when(~F.col("rare") & ~alike, F.col("segment")).when(~F.col("rare") | (~F.col("spoken") & (F.col("known") > 0)), "+")
        kept = branches.select("host", "template", "segment", name.alias("name")).where("name is not null")
        nodes = nodes.join(kept, ["host", "template", "segment"], "left")
        nodes = nodes.select("host", "shape", "rest", "pages", "known", "blocked", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))).alias("template"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``template`` and ``verdict``
    of every page; repeated rows are each judged.  Without a rule or any
    evidence against its template, a page is allowed."""
    work = folder(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    told = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    # numbers differ from page to page and say nothing
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "0"), "/"), lambda s: s != "")
    told = saved(told.select("*", rule.alias("rule"), verdict.alias("says"), segments.alias("shape")), f"{work}/pages")
    known = template_verdicts(told.select("host", "shape", F.when(F.col("says") == "block", 1).when(F.col("says") == "allow", 0).alias("label")), work)
    judged = told.join(known, ["host", "shape"], "left")
    return judged.select("page_id", "host", "path", "rule", "template", F.coalesce("says", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page of the table ``pages``."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
