"""Address verdicts: rules against plain Python, and templates on a clear host."""

from snapgrade.llm.url_filter import judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
SCHEMA = "page_id long, url string"


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    return {urls[r.page_id]: r for r in judge_urls(pages, RULES).collect()}


def test_rules_and_parts(spark):
    found = judged(spark, [
        "https://Sub.Example.ORG/en/12?x=/es/", "http://example.org/en/2", "http://notexample.org/es/1", "http://a.example.org/es/",
        "http://x.com/de/1#f", "http://x.com/DE/1", "http://com/fr/", "http://org", "http://a.net?q=http://b.org/", "no address", None, "://", "x://h/p://q"])
    parts = {u: (r.host, r.path, r.rule) for u, r in found.items()}
    assert parts == {
        "https://Sub.Example.ORG/en/12?x=/es/": ("sub.example.org", "/en/12", "example.org/en/1"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/"),
        "http://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/"),
        "http://x.com/de/1#f": ("x.com", "/de/1", "com/de/"),
        "http://x.com/DE/1": ("x.com", "/DE/1", None),
        "http://com/fr/": ("com", "/fr/", "com/fr/"),
        "http://org": ("org", "", None),
        "http://a.net?q=http://b.org/": ("a.net", "", None),
        "no address": ("", "", None),
        None: ("", "", None),
        "://": ("", "", None),
        "x://h/p://q": ("h", "/p://q", None),
    }
    assert all(r.verdict == dict((rule, v) for v, rule in RULES)[r.rule] for r in found.values() if r.rule)


def test_templates_speak_where_rules_do_not(spark):
    bad = [f"http://bad.com/de/{i}" for i in range(60)] + [f"http://bad.com/it/{i}" for i in range(5)]
    good = [f"http://good.com/fr/{i}" for i in range(60)] + [f"http://good.com/it/{i}" for i in range(5)]
    found = judged(spark, bad + good + ["http://bad.com/it/0"])
    assert {found[u].verdict for u in bad} == {"block"} and {found[u].verdict for u in good} == {"allow"}


def test_a_small_branch_with_clear_labels_does_not_speak_for_others(spark):
    pages = {"en": 900, "fr": 60, "de": 40}
    found = judged(spark, [f"http://a.com/{branch}/{i}" for branch, n in pages.items() for i in range(n)])
    assert {(r.path.split("/")[1], r.verdict) for r in found.values()} == {("en", "allow"), ("fr", "allow"), ("de", "block")}
    assert len({r.template for r in found.values()}) == 3


def test_no_labels_and_no_pages(spark):
    found = judged(spark, ["http://a.net/1", "http://a.net/2"])
    assert {r.verdict for r in found.values()} == {"allow"}
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
