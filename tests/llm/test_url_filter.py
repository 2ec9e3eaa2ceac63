"""Tests for rule-based and vocabulary-based URL filtering, using synthetic URLs."""

from urllib.parse import urlsplit

from pedalpost.llm.queries import URL_RULES, url_verdicts
from pedalpost.llm.url_filter import Rule, UrlVocabulary, classify_urls
from tests.llm.support import assert_rows_equal, read_stored_rows, table
from tests.support import get_final_plan


def run_url_filter(spark, urls, *filter_args):
    return classify_urls(
        table(spark, "page_id bigint, url string", list(enumerate(urls))), *filter_args
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.NET/x?y/z": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://example.net/en/porn#a": (
            "example.net",
            "/en/porn",
            "example.net/en/",
            "allow",
        ),
        "x://m.example.net/EN/": ("m.example.net", "/EN/", "net/", "block"),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://ÉI.org/fr/y://z.net/": ("Éi.org", "/fr/y://z.net/", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, cases, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        result,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.test/PORN": "block",
        "http://a.test/%70orn2": "block",
        "xxx": "block",
        f"http://a.test/{'a/' * 100_000}?q=warez": "block",
        "http://casino-win.test/": "block",
        "http://casino.test/casino/casino": "allow",
        "http://a.test/buy-cheap": "allow",
        "http://essex.test/alphabet/winter/maxxx": "allow",
        "http://a.test/ésex-casino": "allow",
    }
    assert_rows_equal(
        run_url_filter(spark, cases).select("page_id", "verdict"),
        enumerate(cases.values()),
    )


def test_custom_config_and_rule_tie_breaking(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "a.test", "/")]
    vocabulary = UrlVocabulary(
        strict=[], soft={"tea": 9, "green-tea": 1}, min_soft_weight=5
    )
    result = run_url_filter(
        spark, ["x://a.test/", "tea", "green-tea"], rules, vocabulary
    )
    expected = [
        ("block", [], 0),
        ("allow", ["tea"], 9),
        ("block", ["green-tea", "tea"], 10),
    ]
    assert_rows_equal(result.select("verdict", "soft_terms", "soft_weight"), expected)
    assert (
        run_url_filter(spark, ["xxx"], [], UrlVocabulary([], {})).first().verdict
        == "allow"
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages = table(
        spark, "page_id bigint, url string", [(1, "xxx"), (1, "xxx"), (None, None)]
    )
    expected = [(1, "block"), (1, "block"), (None, "allow")]
    assert_rows_equal(classify_urls(pages).select("page_id", "verdict"), expected)
    assert run_url_filter(spark, []).collect() == []


def test_sample_is_classified_in_one_scan_with_column_pruning(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    expected = [(page_id, *urlsplit(url)[1:3]) for page_id, url in pages]
    assert_rows_equal(result.select("page_id", "host", "path"), expected)
    plan = get_final_plan(result)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "html" not in plan
    )
