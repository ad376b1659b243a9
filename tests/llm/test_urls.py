"""Verdicts against a plain reading of the rules."""

from cascata.llm import urls
from cascata.llm.urls import LANGUAGE_RULES, Rule

ADDRESSES = [
    None, "", "no scheme", "http://", "https://Example.COM/en/1", "http://www.example.com/en/", "http://a.net/es/x?y=/fr/",
    "http://a.net/es", "http://net/fr/", "http://x.org/a.com/b", "http://anet/fr/1", "http://b.example.com/EN/", "ftp://a.com",
    "http://a.com?x=/", "http://a.com#://b.net/fr/", "https://wwww.example.com/en/x", "http://b.www.example.com/en/ü",
    "http://a.com:80/", "http://a.net/fr/" + "x" * 9000, "http://é.example.com/en/\nline",
]


def plain(url, rules):
    head, mark, rest = (url or "").partition("://")
    rest = rest.split("?")[0].split("#")[0] if mark else ""
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in rules if f".{host}".endswith(f".{r.host}") and (slash + path).startswith(r.path)]
    best = max(fit, key=lambda r: len(r.text), default=None)
    return host, slash + path, best and best.text, best.verdict if best else "allow"


def check(spark, rules):
    df = spark.createDataFrame([(i, u, 7) for i, u in enumerate(ADDRESSES)], "page_id int, url string, rule int")
    for row in urls.judge(df, rules=rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == plain(ADDRESSES[row.page_id], rules), row.url


def test_language_rules(spark):
    check(spark, LANGUAGE_RULES)


def test_rules_over_several_words(spark):
    # Invented rules, enough to fill more than one 64-bit word and to cross its border.
    more = [Rule("block", f"host{i}.example.com", "/en/" + "p" * i) for i in range(9)]
    check(spark, [*more, *LANGUAGE_RULES, Rule("block", "example.com", "/en/x"), Rule("block", "com", "/e")])


def test_empty_table(spark):
    assert urls.judge(spark.createDataFrame([], "url string")).count() == 0
