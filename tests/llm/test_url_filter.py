"""Tests for URL rule matching and verdict propagation to aliases. All URLs are synthetic."""

import re
from urllib.parse import urljoin

from climasift.frames import create_local_dataframe
from climasift.llm import queries, urls
from climasift.llm.tables import read_table
from climasift.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.made_up import with_conflicting_columns


def judge(spark, rows, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )
    verdicts_df = filter_urls(
        pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    return sorted(verdicts_df.collect(), key=lambda row: row.page_id or 0)


def expected_rule_match(url, rules):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (domain + prefix, v)
        for v, domain, prefix in rules
        if f".{host}".endswith(f".{domain}")
    ]
    matches = [
        (rule, v) for rule, v in matches if path.startswith(rule[rule.index("/") :])
    ]
    return (
        host,
        path,
        *min(
            matches,
            key=lambda match: (-len(match[0]), match[1]),
            default=(None, "allow"),
        ),
    )


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    rules = [*queries.URL_RULES, ("block", "tie.net", "/"), ("allow", "tie.net", "/")]
    page_urls = [
        None,
        "",
        "example.org/es/",
        "http://",
        "http://example.org",
        "http://example.org?/es/",
    ]
    page_urls += [
        "HTTP://WWW.Example.ORG/es/1#x",
        "http://example.org/ES/",
        "http://badexample.org/es/",
    ]
    page_urls += [
        "x://example.org/en/12?a=http://com/de/",
        "http://É.com/de/",
        "http://a.com:80/de/",
    ]
    page_urls += [
        "http://com/fr/",
        "http://a.com/de/\n" + "x" * 100_000,
        "http://com/fr/",
        "http://tie.net/",
    ]
    actual = judge(
        spark,
        [(i or None, url, None) for i, url in enumerate(page_urls)],
        rules,
        customary_redirects=False,
    )
    assert [row[1:5] for row in actual] == [
        expected_rule_match(url, rules) for url in page_urls
    ]


def test_block_verdict_propagates_to_aliases_unless_one_is_allowlisted(spark):
    def make_canonical_link(target):
        return f"<LINK href='{target}' rel=canonical>"

    pages = [
        ("https://bad.net/a", None, "block"),
        ("https://mirror.net/a", make_canonical_link("https://BAD.net/a#top"), "block"),
        (
            "https://mirror.net/x/b",
            '<meta http-equiv="refresh" content="0; url=../a">',
            "block",
        ),
        ("http://www.mirror.net/x/b/?utm_source=feed", "", "block"),
        ("https://short.net/1", None, "block"),
        ("https://copy.net/?a=1&b=2", None, "block"),
        ("https://bad.net/c", make_canonical_link("//copy.net/?a=1&amp;b=2"), "block"),
        ("https://good.net/", make_canonical_link("https://bad.net/b"), "allow"),
        ("https://friend.net/", make_canonical_link("https://bad.net/b"), "allow"),
        ("https://bad.net/b", None, "block"),
        (
            "https://quoting.net/",
            f"<!-- {make_canonical_link('https://bad.net/a')} -->",
            "allow",
        ),
        ("https://mirror.net/other", make_canonical_link("/other"), "allow"),
        (None, make_canonical_link("https://bad.net/a"), "allow"),
    ]
    redirects = [
        ("https://short.net/1", "https://hop.net/"),
        ("https://hop.net/", "https://cdn.bad.net/z"),
        (None, "x"),
    ]
    actual = judge(
        spark,
        [(i, url, html) for i, (url, html, _) in enumerate(pages)],
        [("block", "bad.net", "/"), ("allow", "good.net", "/")],
        redirects=create_local_dataframe(
            spark, redirects, "source string, target string"
        ),
    )
    assert [(row.url, row.verdict) for row in actual] == [
        (url, verdict) for url, _, verdict in pages
    ]
    assert len({row.alias_group for row in actual[:4]}) == 1


def test_resolve_url_matches_urljoin(spark):
    references = [
        "c",
        "./c/",
        "../c?x=/..",
        "../../../c",
        "/c/../d",
        "//b.net/c",
        "?y",
        "http://b.net/",
    ]
    pairs = [
        (base, link)
        for base in ("https://a.net/one/two?q=/", "https://a.net")
        for link in references
    ]
    resolved_df = create_local_dataframe(
        spark, pairs, "base string, link string"
    ).selectExpr(urls.resolve_url("link", "base"))
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_empty_tables(spark):
    assert judge(spark, [], []) == []


def test_verdicts_on_realistic_pages(spark, data_dir):
    pages = read_table(spark, data_dir, "pages").collect()
    expected = [
        (row.page_id, *expected_rule_match(row.url, queries.URL_RULES)) for row in pages
    ]
    assert sorted(
        row[:5] for row in queries.url_verdicts(spark, data_dir).collect()
    ) == sorted(expected)
