"""URL rules against a plain search, features against plain counts, and the trees' accuracy on unseen hosts."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from msgledger.llm import url_filter as uf


# Made-up URLs: plain sites with short paths, and pushy ones with digits, hyphens and parameters.
def made_up_urls(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        word = "".join(rng.choice("abcdefgh") for _ in range(8))
        if i % 2:
            out.append((f"https://{word}.example.org/{word[:3]}/{i % 7}", False))
        else:
            out.append((f"http://win-{rng.randrange(10**6)}-{word}.example.net/a/b/{rng.randrange(10**9)}?x={i}&ref=9", True))
    return out


def test_trees_judge_unseen_hosts(spark):
    known = made_up_urls(400, 1) + [(None, None), ("", None), ("https://x.example.org", None)]
    model = uf.fit(spark.createDataFrame(known, "url string, is_blocked boolean").repartition(3))
    new = made_up_urls(200, 2)
    rows = uf.judge(spark.createDataFrame(new, "url string, is_blocked boolean"), model).collect()
    assert len(rows) == 200
    assert sum((r.verdict == uf.BLOCK) == r.is_blocked for r in rows) >= 190


def test_hosts_paths_and_rules(spark):
    rules = uf.SITE_RULES
    # Odd addresses: no host, capital letters, a host that only ends like a rule's, no path, a line break.
    urls = [None, "", "no host", "HTTP://WWW.Example.COM/en/A?b#c", "http://a.example.com/en/1", "http://example.com/EN/",
            "http://badexample.com/en/", "http://com", "https://x.net/es/", "https://x.net/de/", "x://a//b://c/\nd#e",
            "https://net/fr/?q", "http://é.İ.com/en/", "http://?a/b", "a" * 100_000 + "://b.com/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("kept"))
    got = {r.page_id: r for r in uf.judge(table, uf.UrlModel(None, uf.ALLOW, {None: (0.0, 0.5)}), rules).collect()}
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
            host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
            path = rest[end:].split("?")[0].split("#")[0]
        fitting = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fitting, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == rules.get(rule, uf.ALLOW)


def test_rest_of_a_listed_site_counts_as_allowed(spark):
    rows = [("x.net", "/es/1", True), ("x.net", "/de/1", False), ("a.org", "/es/1", None), ("b.example.com", "/en/", True)]
    table = spark.createDataFrame(rows, "host string, path string, expected boolean")
    known = uf.known_verdict(F.col("host"), F.col("path"), uf.SITE_RULES)
    assert table.where(known.eqNullSafe(F.col("expected"))).count() == 4


def test_features_match_plain_counts(spark):
    urls = ["https://a-b.c1.example.com/x/22?q=1&r=#z", "", "aaaa", None, "ööé://ö.é/"]
    columns = uf.lexical_features(F.col("url"))
    for row in spark.createDataFrame([(u,) for u in urls], "url string").select(
            "url", *[c.alias(n) for n, c in columns.items()]).collect():
        url = row.url or ""
        bits = -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()) if url else 0
        assert abs(row.entropy - bits) < 1e-9
        assert row.digit_ratio == sum(c.isdigit() for c in url) / max(len(url), 1)
        assert row.parameters == (url.count("&") + 1 if "?" in url else 0)


def test_one_verdict_and_no_rows(spark):
    schema = "url string, is_blocked boolean"
    empty = uf.fit(spark.createDataFrame([], schema))
    assert uf.judge(spark.createDataFrame([], schema), empty).count() == 0
    always = uf.fit(spark.createDataFrame([("http://a.b/", True)], schema))
    assert uf.judge(spark.createDataFrame([("http://c.d/", None)], schema), always).first().verdict == uf.BLOCK
