import re
from itertools import product

from lapsecast.llm import queries
from lapsecast.llm.url_filter import RULE_SCHEMA, filter_urls, index_rules
from tests.llm.samples import ascii_lower, documents, sort_rows_null_safe
from tests.support import make_df, read_rows, sample_dir

PAGE_SCHEMA = "page_id bigint, url string"


def brute_force_rule_match(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith("." + rule.partition("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def collect_verdicts(spark, urls, rules):
    result_df = filter_urls(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)), make_df(spark, RULE_SCHEMA, rules)
    )
    return [row.verdict for row in result_df.orderBy("page_id").collect()]


def test_indexed_rule_matching_matches_brute_force(spark):
    hosts = [
        "",
        *"org example.org A.Example.ORG notexample.org example.org.com x.org:80 .com É.org".split(),
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/19?x",
        "/fr/#a",
        "?/de/",
        "/de/\n",
        "/x/example.org/es/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    rows = [
        *enumerate(
            [
                *urls,
                None,
                "",
                "example.org/es/",
                "a://b://c.org/",
                "x://a.org/" + "p/" * 20_000,
            ]
        )
    ]
    rows += [rows[14], (None, urls[14])]
    rules_df = make_df(
        spark, RULE_SCHEMA, [(*rule, 0) for rule in queries.SITE_RULES.items()] * 2
    )
    result_df = filter_urls(documents(spark, rows, PAGE_SCHEMA), rules_df).select(
        "page_id", "host", "path", "pattern"
    )
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(
        (key, *brute_force_rule_match(url, queries.SITE_RULES)) for key, url in rows
    )


def test_wildcards_priorities_and_ties(spark):
    rules = [
        ("*^ads^*", "block", 0),
        ("/*.exe^", "block", None),
        ("*track*", "block", 0),
        ("ads.net", "allow", 5),
        ("a.io/x+(", "block", 0),
        ("tie.io/", "allow", 0),
        ("tie.io/", "block", 0),
        (None, "block", 9),
        ("io", None, 9),
    ]
    cases = {
        "http://my-ads.com": "block",
        "http://roads.com/ads": "allow",
        "http://b.com/dl/setup.exe": "block",
        "http://b.com/setup.exec": "allow",
        "http://backtracker.io/": "block",
        "http://www.ads.net/a.exe": "allow",
        "http://a.io/x+(1)": "block",
        "http://a.io/xx": "allow",
        "http://tie.io/": "block",
    }
    assert collect_verdicts(spark, cases, rules) == list(cases.values())


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark, "token string", [("org",)] * 5 + [("example",)] * 3 + [("en",)] * 2
    )
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [("example.org/en/1", "block", 0), ("org/", "allow", 0), ("*x*", "block", 0)],
    )
    assert {
        row.pattern: row.token for row in index_rules(rules_df, tokens_df).collect()
    } == {
        "example.org/en/1": "en",
        "org/": "org",
        "*x*": "",
    }


def test_empty_tables(spark):
    assert collect_verdicts(spark, [], [("org/", "block", 0)]) == []
    assert collect_verdicts(spark, ["http://a.org/"], []) == ["allow"]


def test_job_returns_expected_verdict_for_every_page(spark):
    results = {
        row.page_id: row
        for row in queries.url_verdicts(spark, sample_dir("sf0.01")).collect()
    }
    for page in read_rows(sample_dir("sf0.01"), "pages"):
        row = results.pop(page["page_id"])
        assert (row.host, row.path, row.rule) == brute_force_rule_match(
            page["url"], queries.SITE_RULES
        )
        blocked_words = set(re.findall("[a-z0-9]+", row.host)) & set(
            queries.BLOCKED_HOST_WORDS
        )
        assert row.verdict == queries.SITE_RULES.get(
            row.rule, "block" if blocked_words else "allow"
        )
    assert not results
