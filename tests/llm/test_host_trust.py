import pytest

from salesloom.llm import host_trust
from salesloom.llm.queries import URL_RULES
from tests.llm import brute

URLS = [
    None, "", "no url", "http://A.Example.ORG/es/x?q=1", "https://example.org/en/12#a", "https://example.org/en/2", "https://notexample.org/es/",
    "http://org", "http://x.com/fr/a://b", "http://x.com/de/", "http://x.com/DE/", "ftp://X.net:80/a?b/c", "//x.com/fr/", "http://com/fr/", "a\n://x.org/é?",
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate([*URLS, URLS[3]])], "page_id bigint, url string, html string, host string")
    found = {r.page_id: r for r in host_trust.judge_urls(pages, URL_RULES).collect()}
    assert len(found) == len(URLS) + 1
    for i, url in enumerate(URLS):
        host, path, rule = brute.judged(url, URL_RULES)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        if rule:
            assert found[i].verdict == URL_RULES[rule]
    assert found[0].verdict == "allow"
    assert host_trust.judge_urls(pages.limit(0), URL_RULES).count() == 0


def ranks(seeds, links, damping=0.85, steps=200):
    """Trust by repeated sums over all links."""
    out, moving = dict(seeds), dict(seeds)
    for _ in range(steps):
        following = {}
        for (a, b), n in links.items():
            share = n / sum(m for (x, _), m in links.items() if x == a)
            following[b] = following.get(b, 0) + damping * share * moving.get(a, 0)
        moving = following
        for host, w in moving.items():
            out[host] = out.get(host, 0) + w
    return out


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    links = {("good.org", "friend.net"): 3, ("good.org", "other.net"): 1, ("friend.net", "good.org"): 1, ("farm.net", "bad.org"): 5,
             ("farm.net", "friend.net"): 1, ("ring.net", "farm.net"): 2, ("friend.net", "friend.net"): 9}
    html = lambda host: "".join(f'<a class=x href="http{"s" * (i % 2)}://{b.upper()}/p?x">t</a>' * n for i, ((a, b), n) in enumerate(links.items()) if a == host)
    hosts = sorted({h for pair in links for h in pair})
    pages = [(i, f"http://{h}/", html(h)) for i, h in enumerate(hosts)] + [(99, None, '<a href="http://bad.org/">')]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.host: r for r in host_trust.judge_urls(frame, {"good.org/": "allow", "bad.org/": "block"}).collect()}
    between = {k: n for k, n in links.items() if k[0] != k[1]}
    trust = ranks({"good.org": 1.0}, between)
    distrust = ranks({"bad.org": 1.0}, {(b, a): n for (a, b), n in between.items()})
    for host in hosts:
        assert found[host].trust == pytest.approx(trust.get(host, 0), abs=0.01)
        assert found[host].distrust == pytest.approx(distrust.get(host, 0), abs=0.01)
    assert {h for h in hosts if found[h].verdict == "block"} == {"bad.org", "farm.net", "ring.net"}
