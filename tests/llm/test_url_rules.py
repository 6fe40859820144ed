"""URL rules against a plain search of all rules."""

from __future__ import annotations

import re

from mindlake.llm import url_rules
from mindlake.sources.tables import read_table


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def plain(url, sites, words=()):
    """(host, path, rule, verdict) by trying every rule."""
    host, path = parts(url)
    fitting = [(len(site), verdict, site) for site, verdict in sites
               for own, slash, rest in [site.partition("/")]
               if (host == own or host.endswith("." + own)) and path.startswith(slash + rest)]
    if fitting:
        _, verdict, site = max(fitting)
        return host, path, site, verdict
    return host, path, None, "block" if set(re.split(r"[\W_]+", host)) & set(words) else "allow"


def test_pages_are_judged_as_by_all_rules(spark, data_root):
    root = f"{data_root}/sf0.01"
    sites = [(rule.name, rule.verdict) for rule in url_rules.SITE_RULES]
    words = [rule.words[0] for rule in url_rules.WORD_RULES]
    want = {r.page_id: plain(r.url, sites, words) for r in read_table(spark, root, "pages").collect()}
    got = {r.page_id: tuple(r)[1:] for r in url_rules.page_verdicts(spark, root).collect()}
    assert got == want and {verdict for *_, verdict in want.values()} == {"allow", "block"}


def test_many_rules_from_a_table(spark):
    # Made-up sites and addresses.
    sites = [(f"site{k}.example/{'news/' if k % 3 else ''}", ("allow", "block")[k % 2]) for k in range(30000)]
    sites += [("example/", "allow"), ("a.site9.example/news/x", "allow"), ("site9.example/", "block")]
    table = spark.createDataFrame([*sites, *sites[:5], (None, "block"), ("org/", None)], "site string, verdict string")
    urls = [f"https://{host}site{k}.example/{path}" for k in range(0, 30000, 997)
            for host in ("", "A.", "not") for path in ("", "news/x?y", "newsletter")]
    urls += ["http://a.site9.example/news/xyz", "http://b.site9.example/", "http://other.org/", "", None]
    rows = spark.createDataFrame([*enumerate(urls)], "id long, url string")
    rules = url_rules.site_rules(table)
    assert len(rules) == len(set(sites))
    got = {r.row.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(rows, rules).collect()}
    assert got == {k: plain(url, sites) for k, url in enumerate(urls)}
    assert url_rules.judge_urls(rows.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(rows, []).collect()} == {"allow"}
