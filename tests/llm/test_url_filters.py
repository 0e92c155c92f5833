import pytest
from pyspark.sql import functions as F

from layerwarden.llm.url_filters import (
    extract_alias_links,
    filter_urls,
    match_rules,
    build_rule_table,
)
from layerwarden.llm.urls import extract_aliases
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import to_multiset, index_by_key, create_df

PAGES_SCHEMA = "url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"

# All URLs are synthetic test data.
EXPECTED_RULE_MATCHES = {
    "http://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://example.net.É.test?x=://y/": ("example.net.É.test", "", None, "allow"),
    "ftp://tie.test/a\nb": ("tie.test", "/a\nb", "tie.test/a", "allow"),
    "example.net/": ("", "", None, "allow"),
    "file:///net/": ("", "/net/", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
}


@pytest.fixture
def rules(spark):
    valid_rules = build_rule_table(
        spark, ["example.net/en/", "tie.test/a"], ["NET/", "net/", "tie.test/a"]
    )
    return valid_rules.union(
        create_df(spark, RULES_SCHEMA, [("block", None, "/"), (None, "planet", "/")])
    )


def canonical(target_url):
    return f'<head><link href="{target_url}" rel="canonical"></head>'


def test_applies_longest_matching_rule_to_edge_cases_and_duplicate_rows(spark, rules):
    pages = create_df(
        spark, PAGES_SCHEMA, [(url, None) for url in EXPECTED_RULE_MATCHES] * 2
    )
    result = filter_urls(
        add_conflicting_columns(pages, "host", "verdict"),
        rules,
        extract_alias_links(pages),
    )
    assert_conflicting_columns_preserved(result)
    assert to_multiset(result.select("url", "host", "path", "rule", "verdict")) == {
        (url, *expected): 2 for url, expected in EXPECTED_RULE_MATCHES.items()
    }


def test_blocks_propagate_to_aliases_unless_any_alias_is_explicitly_allowed(
    spark, rules
):
    meta_refresh = '<META content="0; URL=https://mirror.test/1" http-equiv=Refresh>'
    cases = [
        ("http://bad.net/1", None, "block", None),
        ("http://mirror.test/1", canonical("//bad.net/1"), "block", "http://bad.net/1"),
        (
            "https://mirror.test:443/1?utm_source=x#top",
            None,
            "block",
            "http://bad.net/1",
        ),
        ("http://short.test/1", meta_refresh, "block", "http://bad.net/1"),
        ("http://hop.test/0", None, "block", "http://pageless.net/"),
        ("http://mirror.test/1?page=2", None, "allow", None),
        ("http://example.net/en/2", canonical("http://bad.net/2"), "allow", None),
        ("http://bad.net/2", canonical("http://mirror.test/2"), "block", None),
        ("http://mirror.test/2", canonical("http://example.net/en/2"), "allow", None),
        ("http://fine.test/", canonical("/"), "allow", None),
        (None, canonical("http://bad.net/1"), "allow", None),
    ]
    redirect_chain = [
        *(f"http://hop.test/{n}" for n in range(20)),
        "http://pageless.net/",
        None,
    ]
    pages = create_df(spark, PAGES_SCHEMA, [case[:2] for case in cases])
    links = extract_alias_links(pages).union(
        create_df(spark, "a string, b string", zip(redirect_chain, redirect_chain[1:]))
    )
    result = index_by_key(filter_urls(pages, rules, links), "url")
    assert [
        (url, row.html, row.verdict, row.blocked_by) for url, row in result.items()
    ] == [next(case for case in cases if case[0] == url) for url in result]
    assert len(result) == len(cases)


def test_extracts_aliases_only_from_valid_tags():
    markup = (
        f"<!-- {canonical('/comment')} --><script>'{canonical('/script')}'</script>"
        f"<link rel=stylesheet href=/style><meta http-equiv=refresh content=30>{'x' * 2_000_000}"
        f"{canonical('http://[broken')}<LINK REL='Canonical' HREF='../b?x=1&amp;y=2'>"
    )
    assert extract_aliases("http://a.test/d/e/f", markup) == [
        "http://a.test/d/b?x=1&y=2"
    ]


def test_handles_empty_input(spark, rules):
    pages = create_df(spark, PAGES_SCHEMA, [("http://bad.net/", "")])
    assert (
        filter_urls(pages, rules.limit(0), extract_alias_links(pages)).first().verdict
        == "allow"
    )
    assert (
        filter_urls(
            pages.limit(0), rules, extract_alias_links(pages.limit(0))
        ).collect()
        == []
    )


def test_scales_to_a_host_with_many_rules_and_pages(spark):
    # A cross join of pages and rules would require 20 billion comparisons.
    urls = spark.range(200_000).selectExpr(
        "concat('http://a.hub.test/u/', id, '/x') AS url"
    )
    rules = spark.range(0, 200_000, 2).selectExpr(
        "'block' AS verdict", "'hub.test' AS host", "concat('/u/', id, '/') AS path"
    )
    matches_expected_rule = F.col("url") == F.format_string("http://a.%sx", "rule")
    assert match_rules(urls, rules).groupBy(
        matches_expected_rule
    ).count().collect() == [(True, 100_000)]
