"""Address rules and templates, on addresses made up here."""

from sparklake.llm import urls
from sparklake.llm.common import saved
from sparklake.llm.urls import judge_pages

SCHEMA = "page_id long, url string, host string"


def test_rules_and_parts(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/a#b": ("notexample.com", "/en/a", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "x://b.net/es/#f": ("b.net", "/es/", "net/es/", "block"),
        "http://É.net?/fr/": ("É.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "clash") for i, url in enumerate(cases)] + [(0, next(iter(cases)), "repeated row")]
    got = judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = list(cases.values())
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.page_id] for r in got)
    assert judge_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_templates_carry_verdicts_to_pages_without_a_rule(spark):
    rules = [(f"shop.org/ads/{c}", "block") for c in "abcdefgh"] + [(f"shop.org/docs/{c}", "allow") for c in "abcdefgh"]
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    pages = [(kind, c) for kind in ("ads", "docs", "new") for c in "abcdefghijkl" * 8]
    rows = [(i, f"http://shop.org/{kind}/{c}{name(i)}", "") for i, (kind, c) in enumerate(pages)]
    got = judge_pages(spark.createDataFrame(rows, SCHEMA), rules).where("rule is null").collect()
    assert {(r.path.split("/")[1], r.verdict) for r in got} == {("ads", "block"), ("docs", "allow"), ("new", "allow")}


def test_few_labelled_pages_do_not_speak_for_a_long_tail(spark):
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    blocked = [f"{part}/{name(i)}" for part in ("es", "fr") for i in range(10)]
    tail = [f"u{name(i)}/{name(7 * i)}" for i in range(2000)]
    # the second host's blocked branches are common, and so alike that they merge
    paths = [("few.net", p) for p in blocked + tail] + [("many.net", p) for p in blocked * 50 + tail]
    rows = [(i, f"http://{host}/{p}", "") for i, (host, p) in enumerate(paths)]
    got = judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert all(r.verdict == ("block" if r.rule else "allow") for r in got)


def test_deep_paths_are_told_apart(spark):
    rules = [(f"deep.org/a/b/c/d/e/ads/{c}", "block") for c in "abcdefgh"] + [(f"deep.org/a/b/c/d/e/docs/{c}", "allow") for c in "abcdefgh"]
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    pages = [(kind, c) for kind in ("ads", "docs", "new") for c in "abcdefghijkl" * 8]
    rows = [(i, f"http://deep.org/a/b/c/d/e/{kind}/{c}{name(i)}", "") for i, (kind, c) in enumerate(pages)]
    got = judge_pages(spark.createDataFrame(rows, SCHEMA), rules).where("rule is null").collect()
    assert {(r.path.split("/")[6], r.verdict) for r in got} == {("ads", "block"), ("docs", "allow"), ("new", "allow")}


def test_segments_that_all_pages_share_take_no_round(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(urls, "saved", lambda df, path: rounds.append(path) or saved(df, path))
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    told = []
    for shared in ("a", "/".join("abcdefghij" * 4)):
        rounds.clear()
        rules = [(f"far.org/{shared}/ads/{c}", "block") for c in "abcdefgh"] + [(f"far.org/{shared}/docs/{c}", "allow") for c in "abcdefgh"]
        pages = [(kind, c) for kind in ("ads", "docs") for c in "abcdefghijkl" * 8]
        rows = [(i, f"http://far.org/{shared}/{kind}/{c}{name(i)}", "") for i, (kind, c) in enumerate(pages)]
        told.append((sorted((r.page_id, r.verdict) for r in judge_pages(spark.createDataFrame(rows, SCHEMA), rules).collect()), len(rounds)))
    assert told[0] == told[1]
    assert {(i < 96, verdict) for i, verdict in told[1][0]} == {(True, "block"), (False, "allow")}
