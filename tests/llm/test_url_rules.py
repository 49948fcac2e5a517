"""URL rules against regular expressions and plain string tests."""

import re

import numpy as np
import pytest

from palletwise.llm import url_rules

URLS = [None, "", "no scheme.org/es/", "http://example.org", "http://example.org/", "HTTPS://Www.EXAMPLE.org/es/1?x#y", "http://example.org/en/12",
        "http://example.org/en/2", "http://notexample.org/es/", "x://org/", "://com/fr/a", "http://a.com/de/", "http://a.com/DE/", "http://com?/fr/",
        "http://a.net/x#://org/", "http://casino-royal.net/a", "http://a.net/casino", "http://a.net/b/login", "http://a.net/loginx", "http://é.org/fr/ü",
        "http://my.casino.com/fr/1", "http://a.net/pic.jpg?size=2", "http://a.net/pic.jpg/more", "http://a.net/cal\nendar/", "http://evil.net/foo.org/",
        "http://a.net/" + "long/" * 20_000 + "end.exe", "http://b.com/fr/1", "http://b.com/fr/1", "http://.org/", "http:///org/"]


def as_regex(glob):
    host, slash, path = glob.partition("/")
    part = lambda text, run: "".join(run if c == "*" else "[^/]" if c == "?" else re.escape(c) for c in text)
    return re.compile(part(host, "[^/]*") + slash + part(path, ".*"), re.S)


def split(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def test_verdicts_equal_plain_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'x' as host", "'y' as verdict").repartition(3)
    got = {r.page_id: r for r in url_rules.judged(pages).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = split(url)
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        glob = next((g for g in url_rules.BLOCKED_GLOBS if as_regex(g).fullmatch(f".{host}{path}")), None)
        want = (i, host, path, rule, verdict or ("block" if glob else "allow"), glob)
        assert tuple(got[i]) == want, url and url[:60]
    assert {r.rule for r in got.values()} == {None, "org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/"}
    assert {"block", "allow"} == {r.verdict for r in got.values() if r.rule is None}


@pytest.mark.parametrize("seed", range(5))
def test_automaton_equals_regular_expressions(seed):
    random = np.random.default_rng(seed)
    draw = lambda letters, most: "".join(random.choice(list(letters), random.integers(0, most)))
    globs, texts = [draw("ab/?**é", 12) for _ in range(60)], [draw("aab/é語", 14) for _ in range(300)]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    got = url_rules.Automaton(globs).matches(np.frombuffer(b"".join(data), np.uint8), offsets)
    want = [[bool(as_regex(g).fullmatch(t)) for g in globs] for t in texts]
    assert (got == np.array(want)).all() and got.any()


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judged(none).collect() == []
    one = spark.createDataFrame([(None, "http://a.b/c")], none.schema)
    assert tuple(url_rules.judged(one, site_rules=[], blocked=[]).first()) == (None, "a.b", "/c", None, "allow", None)
