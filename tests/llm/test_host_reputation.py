import random

from starmart.llm.host_reputation import RULES, judged_urls


def plain(url):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[end:].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_hosts_paths_and_rules(spark):
    urls = [None, "", "no scheme/x", "http://", "HTTP://WWW.Example.NET/en/x?q=/de/", "http://a.example.net", "x://net/",
            "http://example.com/de/1#a", "http://notexample.com/de/", "http://a.org/fr/", "http://É.org/fr", "a://b://c/d",
            "http://h?x/y", "http://h#x/y", "http://example.net/en", "http://net"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "page_id long, bad int")
    got = {r.page_id: r for r in judged_urls(pages, labels).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict or "allow"), url
    assert judged_urls(pages.limit(0), labels).collect() == []


def test_bad_hosts_are_blocked_once_known(spark):
    """Made-up hosts: a bad one, its young sibling, good ones, and one bad page alone."""
    rng = random.Random(0)
    rows, labels = [], []
    for host, n, share in [("bad.spam.com", 300, 0.95), ("worse.spam.com", 300, 0.9), ("good.news.com", 300, 0.05),
                           ("one.blog.com", 1, 1), ("fine.shop.com", 300, 0.1), ("new.spam.com", 3, 1)]:
        for _ in range(n):
            labels.append((len(rows), int(rng.random() < share)))
            rows.append((len(rows), f"http://{host}/x"))
    rows += [(None, "http://good.news.com/x"), (0, rows[0][1])]
    got = judged_urls(spark.createDataFrame(rows, "page_id long, url string"),
                      spark.createDataFrame(labels + [(0, None)], "page_id long, bad int")).collect()
    assert len(got) == len(rows)
    by = {r.host: r for r in got}
    assert by["bad.spam.com"].verdict == by["worse.spam.com"].verdict == "block"
    assert all(by[h].verdict == "allow" for h in ("good.news.com", "one.blog.com", "fine.shop.com"))
    assert by["new.spam.com"].bad_share > by["one.blog.com"].bad_share > by["good.news.com"].bad_share
