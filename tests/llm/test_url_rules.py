import random
import re

from vigil.llm.url_rules import RULES, apply_url_rules, url_verdicts


def by_hand(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h), len(p), h + p, v) for h, p, v in rules
            if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_rules_match_brute_force(spark):
    rng = random.Random(5)
    hosts = ["org", "a.org", "b.a.org", "ab.org", "com", "x.com", "y.x.com", "", "c.b.a.org"]
    paths = ["/", "/a", "/a/", "/a/b", "/ab", "", "/a/b/c"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.5]
    rules += [rules[0], (None, "/", "block"), ("org", None, "block")]
    urls = [None, "", "no scheme", "http://", "://", "HTTP://A.ORG/a?x#y", "http://a.org?/a", "http://a.org/a\n/b", "//a.org/a"]
    urls += [f"http://{rng.choice(['', 'w.', 'B.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'z', '/q', '?a/b'])}"
             for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr(
        "*", "'old' AS verdict", "1 AS at", "2 AS key")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = apply_url_rules(pages, table).collect()
    assert len(got) == len(urls)
    want_rules = {}
    for h, p, v in rules:
        want_rules[h, p] = max(v, want_rules.get((h, p), ""))
    want_rules = [(h, p, v) for (h, p), v in want_rules.items()]
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == by_hand(r.url, want_rules), r.url
    assert apply_url_rules(pages.limit(0), table).count() == 0
    assert {r.verdict for r in apply_url_rules(pages, table.limit(0)).collect()} == {"allow"}


def test_standing_rules_on_pages(spark, small):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    got = url_verdicts(spark, small).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == by_hand(urls[r.page_id], RULES)
