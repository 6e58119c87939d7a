from itertools import product

import pytest

from cargolens.errors import ConfigurationError
from cargolens.llm import queries
from cargolens.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import corpus

RULES = [
    ("block", "test"),
    ("allow", "A.test/"),
    ("block", "a.test/x"),
    ("allow", "a.test/x/y/"),
    ("allow", "b.test/p/"),
    ("block", "test/p/qq"),
    ("block", "tie.test/"),
    ("allow", "tie.test/"),
]
EXPECTED_DECISIONS = {
    "http://a.test": ("test", "block"),
    "http://deep.A.TEST/": ("A.test/", "allow"),
    "http://aa.test/": ("test", "block"),
    "http://a.test/xyz": ("a.test/x", "block"),
    "http://a.test/X": ("A.test/", "allow"),
    "http://a.test/x/y": ("a.test/x", "block"),
    "http://a.test/x/y/" + "z/" * 50_000: ("a.test/x/y/", "allow"),
    "http://b.test/p/qq": ("b.test/p/", "allow"),
    "http://tie.test/": ("tie.test/", "block"),
    "http://test.example/": (None, "undecided"),
    "": (None, "undecided"),
    None: (None, "undecided"),
}


@pytest.mark.parametrize("max_trie_chars", [10**6, 25])
def test_longest_matching_rule_takes_precedence(spark, max_trie_chars):
    urls = [*EXPECTED_DECISIONS] * 2
    pages_df = corpus.with_extra_columns(
        corpus.table(spark, "url string", zip(urls)), "best HOST"
    )
    result_df = apply_url_rules(
        pages_df, RULES, default="undecided", max_trie_chars=max_trie_chars
    )
    assert result_df.columns == [
        "url",
        "_row",
        "a.b",
        "best",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    expected = [(url, "extra", *EXPECTED_DECISIONS[url]) for url in urls]
    assert_same_rows(result_df.select("url", "best", "rule", "verdict"), expected)


def test_empty_rules_default_to_allow_and_malformed_rules_raise(spark):
    pages_df = corpus.table(spark, "url string", [["http://a.test/"]])
    assert apply_url_rules(pages_df, []).first().verdict == "allow"
    for rule in [("deny", "a.test/"), ("block", "/no-host")]:
        with pytest.raises(ConfigurationError):
            apply_url_rules(pages_df, [rule])


def test_filter_urls_matches_reference_sql(spark, small_dir, tmp_path):
    hosts = ["", "net", "X.Example.NET", "myexample.net", "example.com"]
    hosts += ["a.org", "a.net:80", "İ.net."]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/1?x=/",
        "?u=http://a.net/",
        "/fr/#/",
        "//fr/\n",
    ]
    urls = [None, *map("".join, product(["http://", "://", "//"], hosts, paths))]
    for data_dir in (small_dir, corpus.write_tables(tmp_path, pages=enumerate(urls))):
        corpus.assert_query_matches_sql(spark, "filter_urls", data_dir)


def test_filter_urls_prunes_html_column_and_avoids_shuffle(spark, small_dir):
    plan = physical_plan(queries.filter_urls(spark, small_dir))
    assert (
        "html" not in plan and "Exchange" not in plan and plan.count("EvalPython") == 1
    )
