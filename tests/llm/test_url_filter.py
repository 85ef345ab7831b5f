from lakestrata.llm.url_filter import LANGUAGE_RULES, judge_urls


def test_longest_fitting_rule_wins(spark):
    cases = {
        "https://a.example.com/en/1?x=/de/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/x#y": ("b.net", "/es/x", "net/es/", "block"),
        "http://b.net/esx/": ("b.net", "/esx/", None, "allow"),
        "http://b.com": ("b.com", "", None, "allow"),
        "b.net/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://b.org/com/x.com\n/y": ("b.org", "/com/x.com\n/y", None, "allow"),
        "x://y://c.net/fr/\n": ("y:", "//c.net/fr/\n", None, "allow")}
    urls = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, rule string")
    found = judge_urls(urls, LANGUAGE_RULES).collect()
    assert len(found) == len(cases) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert judge_urls(urls.limit(0), LANGUAGE_RULES).count() == 0
