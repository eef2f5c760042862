"""Tests for main text extraction. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from climasift.frames import create_local_dataframe
from climasift.llm import queries
from climasift.llm.boilerplate import HostTemplates, assign_shards, extract_main_text
from climasift.llm.html_blocks import FURNITURE, parse_blocks
from climasift.llm.tables import read_table
from tests.llm.made_up import generate_text, with_conflicting_columns


def make_paragraph(seed, num_words=40):
    return " ".join(generate_text(seed, num_words).split())


def make_unlabelled_page(page_id, paragraphs):
    """Build a page with no semantic markup to distinguish the template from the article."""
    menu = "".join(
        f"<div>{item}</div>" for item in ("Home", "World", "Sport", "About us")
    )
    article = "".join(f"<p>{text}" for text in paragraphs)
    return f"<div>{menu}</div><div>{make_paragraph(-1 - page_id % 3, 12)}</div><div>{article}</div><div>{make_paragraph(-9)}</div>"


def extract(spark, rows, **settings):
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )
    results = extract_main_text(pages, HostTemplates(**settings)).collect()
    assert all(row.n_chars == len(row.text) for row in results)
    return [row.text for row in sorted(results, key=lambda row: row.page_id or 0)]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b>c <i>d</i>\n\te<br>f<p>g", ["abc d e f", "g"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy &nosuch;",
            ["<b> &amp; é😀 © &nosuch;"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</SCRIPT ><style>p{}</style>yes<!-- <p>no --> too',
            ["yes too"],
        ),
        ('<p title="a > b">1 < 2 <3</p></div></b>after', ["1 < 2 <3", "after"]),
        ("<p>kept<script>never closed", ["kept"]),
        (
            "<header>no</header><article><header><h1>title</h1></header>body<footer>no",
            ["title", "body"],
        ),
        (
            '<div class="x cookieNotice"><p>no</div><div id=comments><article>no</article></div>yes',
            ["yes"],
        ),
        (
            '<div class="has-sidebar shadow"><p>yes <span class=ad>no</span> too<p hidden>no',
            ["yes", "too"],
        ),
        (
            "<ul><li><a>Home</a> | <a>News</a><li class=ad>no<li>see <a>this</a></ul>",
            ["see this"],
        ),
        (
            "<form><main><table><td>a<td>b</table></main><button>no</button></form>",
            ["a", "b"],
        ),
    ],
)
def test_parse_blocks_extracts_content_blocks(page, texts):
    assert [
        block.text for block in parse_blocks(page) if block.zone != FURNITURE
    ] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / <p> </p> <a <!-- --> = ' x &# <nav> </li> <li> <script> <br>".split()
        )
    )
)
def test_parse_blocks_handles_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


@pytest.mark.parametrize("settings", [{}, {"use_markup": False}, {"shard_pages": 60}])
def test_detects_repeated_template_without_semantic_markup(spark, settings):
    articles = [
        [make_paragraph(100 + i), "Short.", make_paragraph(500 + i)] for i in range(180)
    ]
    rows = [
        (i, f"http://A.example/{i}", make_unlabelled_page(i, article))
        for i, article in enumerate(articles)
    ]
    assert extract(spark, rows, **settings) == [
        " ".join(article) for article in articles
    ]


@pytest.mark.parametrize("use_markup", [True, False])
def test_detects_notice_shared_by_two_pages_across_host_shards(spark, use_markup):
    def make_page(page_id):
        return f"<div><p>{make_paragraph(page_id)}</div><p>{make_paragraph(200 + page_id, 8)}<hr>{make_paragraph(100 + page_id // 2, 8)}"

    rows = [(i, "http://a.example/", make_page(i)) for i in range(40)]
    expected = [f"{make_paragraph(i)} {make_paragraph(200 + i, 8)}" for i in range(40)]
    assert extract(spark, rows, shard_pages=4, use_markup=use_markup) == expected


@pytest.mark.parametrize("key", [(None, None), (7, "http://a.example/")])
def test_duplicate_ids_and_urls_do_not_skew_shards(spark, key):
    pages = create_local_dataframe(
        spark,
        [(*key, f"<p>Page {i}") for i in range(200)],
        "page_id long, url string, html string",
    )
    shard_sizes = dict(
        assign_shards(pages, HostTemplates(shard_pages=20))
        .groupBy("shard")
        .count()
        .collect()
    )
    assert sum(shard_sizes.values()) == 200
    assert max(shard_sizes.values()) < 40


def test_counts_repeats_only_across_pages_of_same_host(spark):
    rows = [
        (i, f"http://{i}.example/", f"<p>{make_paragraph(1)}" * 2) for i in range(3)
    ]
    assert (
        extract(spark, rows, use_markup=False)
        == [f"{make_paragraph(1)} {make_paragraph(1)}"] * 3
    )


def test_duplicate_articles_and_quoted_passages_are_not_boilerplate(spark):
    articles = [
        [make_paragraph(100 + max(i, 9)), make_paragraph(50 if i < 15 else 500 + i)]
        for i in range(30)
    ]
    rows = [
        (i, "http://a.example/", make_unlabelled_page(i, article))
        for i, article in enumerate(articles)
    ]
    rows += [
        (30 + i, "http://b.example/", f"<article><p>{make_paragraph(20)}<p>Copy {i}")
        for i in range(8)
    ]
    expected = [" ".join(article) for article in articles] + [
        f"{make_paragraph(20)} Copy {i}" for i in range(8)
    ]
    assert extract(spark, rows) == expected


def test_removes_site_wide_block_inside_article(spark):
    rows = [
        (
            i,
            "http://a.example/",
            f"<article><p>{make_paragraph(i)}<p>{make_paragraph(99, 9)}</article>",
        )
        for i in range(8)
    ]
    assert extract(spark, rows) == [make_paragraph(i) for i in range(8)]


@pytest.mark.parametrize("settings", [{"shard_pages": 10}, {"shard_bytes": 400}])
def test_article_block_frequency_is_computed_across_all_host_shards(spark, settings):
    notice = make_paragraph(999, 9)
    rows = []
    expected = []
    for host, notice_count, is_retained in (("a", 30, False), ("b", 29, True)):
        for page_index in range(40):
            blocks = [make_paragraph(len(rows)), notice][
                : 1 + (page_index < notice_count)
            ]
            rows.append(
                (
                    len(rows),
                    f"http://{host}.example/",
                    f"<article><p>{'<p>'.join(blocks)}</article>",
                )
            )
            expected.append(" ".join(blocks) if is_retained else blocks[0])
    assert extract(spark, rows, **settings) == expected


def test_handles_edge_case_pages(spark):
    long_text = make_paragraph(1, 60_000)
    rows = [
        (None, None, "plain"),
        (1, "http://a/", None),
        (2, "http://b/", ""),
        (3, "x", "<nav>menu</nav>"),
    ]
    rows += [(4, "http://c/", "<div>" * 5000 + long_text)] * 2
    assert extract(spark, rows) == ["plain", "", "", "", long_text, long_text]
    assert extract(spark, []) == []


def test_extracts_exact_article_text_from_realistic_pages(spark, data_dir):
    def extract_article(page):
        content = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", content)).split())

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_table(spark, data_dir, "pages").collect()
    }
    results = queries.page_main_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in results} == expected
