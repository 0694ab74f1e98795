"""Tests for main-text extraction. All pages and hosts are synthetic."""

import re
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm.extraction import longest_common_subsequence, extract_main_text
from flowtally.llm.html_lines import FURNITURE, text_lines
from tests.builders import make_df, explain_plan
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
KEY_LISTS = st.lists(st.integers(0, 3), max_size=12)


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><div>Sign in</div>{body}<div>More from {section}</div>"


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    df = make_df(
        spark, PAGE_SCHEMA, [(i, *page) for i, page in enumerate(pages)]
    ).repartition(3)
    return [row.text for row in extract_main_text(df).orderBy("page_id").collect()]


@settings(deadline=None, database=None)
@given(KEY_LISTS, KEY_LISTS)
def test_lcs_returns_common_subsequence_of_maximum_length(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(np.array(left), np.array(right))
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "html, kept",
    [
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<P>a &amp;lt;\n <b>b</b>c&#233;<br>d<p title='x>y'>1 < 2",
            ["a &lt; bcé", "d", "1 < 2"],
        ),
        ("<nav>a</nav><aside><p>b</aside><form>c</form><p>d</i></div><footer>e", ["d"]),
        (
            '<div id="commentList">a</div><div class="x ad-slot">b</div><div class="head">c',
            ["c"],
        ),
        ('<body class="sidebar"><div class="has-sidebar">a</div><p hidden>b', ["a"]),
        (
            '<li><a href="/">a</a> | <a href="/">b</a><li>see <a href="/">this</a>',
            ["see this"],
        ),
        (
            "<article><header><h1>a</h1>by b</header><p>c <button>d</button> e",
            ["a", "c e"],
        ),
        ("<p>a<svg/> b</p><script>never closed<p>c", ["a b"]),
        ("<form>a<main>b<form>c</form></main></form>", ["b"]),
        ('<span class="ad"><div>a</div></span>b', ["b"]),
    ],
)
def test_text_lines_classifies_boilerplate_by_markup(html, kept):
    assert [line.text for line in text_lines(html) if line.kind != FURNITURE] == kept


def test_removes_per_section_templates_on_large_host(spark):
    rng = Random(1)
    articles = [[prose(rng, 20), prose(rng, 15)] for _ in range(600)]
    pages = [
        (
            f"https://Site.test/s{i % 300:03}/{i}",
            make_non_semantic_page(f"section {i % 300}", *article),
        )
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == [" ".join(article) for article in articles]


def test_preserves_article_text_in_duplicate_pages_and_quotations(spark):
    text_a, text_b, quote = (prose(Random(seed), 30) for seed in range(3))
    semantic_html = (
        "<div>Top</div><article><p>{}</p><p>{}</p><div>Was this useful?</div></article>"
    )
    pages = [
        ("http://a.test/1", make_non_semantic_page("a", text_a)),
        ("http://a.test/1?print", make_non_semantic_page("a", text_a)),
        ("http://a.test/2", make_non_semantic_page("a", text_b)),
        ("http://b.test/1", semantic_html.format(text_a * 2, quote)),
        ("http://b.test/2", semantic_html.format(text_b * 2, quote)),
        ("http://c.test/1", f"<p>{text_a}"),
        ("http://c.test/2", f"<p>{text_a}"),
    ]
    expected = [
        text_a,
        text_a,
        text_b,
        f"{text_a * 2} {quote}",
        f"{text_b * 2} {quote}",
        text_a,
        text_a,
    ]
    assert extract_texts(spark, pages) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize("broadcast_bytes", [10**7, 0])
def test_long_runs_of_duplicates_are_paired_with_a_distinct_page(
    spark, broadcast_bytes
):
    rng, pages = Random(4), []
    text_a, text_b = prose(rng, 30), prose(rng, 30)

    def add_page(url: str, section: str, *paragraphs: str) -> None:
        html = make_non_semantic_page(section, *paragraphs)
        pages.append((f"http://{url}", html, " ".join(paragraphs)))

    for i in range(600):
        add_page(f"exact.test/1?utm_source={i}", "a", text_a)
        add_page(f"near.test/b/1?utm_source={i}", "b", text_a, f"Seen {i} times")
    add_page("exact.test/2", "a", text_b)
    add_page("near.test/a/1", "a", prose(rng, 30))
    add_page("near.test/a/2", "a", prose(rng, 30))
    add_page("near.test/b/2", "b", text_b)

    df = make_df(
        spark, PAGE_SCHEMA, [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    )
    texts = extract_main_text(df, broadcast_bytes).select("page_id", "text")
    assert_same_rows(texts, [(i, text) for i, (_, _, text) in enumerate(pages)])


def test_keeps_shared_article_and_removes_large_template(spark):
    rng = Random(5)
    text_a, text_b = prose(rng, 30), prose(rng, 30)
    menu = [f"Menu entry {i}" for i in range(60)]
    articles_by_host = {
        "quoted": [[text_a], *([text_a, prose(rng, 90)] for _ in range(12)), [text_b]],
        "copies": [[text_a, "Monday"], [text_a, "Friday"]],
        "menus": [[*menu, text_a], [*menu, text_b]],
        "stub": [["Gone"], [text_a], [text_b]],
    }
    pages = {
        f"http://{host}.test/{i:02}": make_non_semantic_page("a", *paragraphs)
        for host, articles in articles_by_host.items()
        for i, paragraphs in enumerate(articles)
    }
    texts = dict(zip(pages, extract_texts(spark, list(pages.items()))))
    assert {host: texts[f"http://{host}.test/00"] for host in articles_by_host} == {
        "quoted": text_a,
        "copies": f"Welcome to a Sign in {text_a} Monday More from a",
        "menus": text_a,
        "stub": "Gone",
    }


def test_html_is_not_shuffled_above_broadcast_threshold(spark, capsys):
    articles = [prose(Random(seed), 30) for seed in range(4)]
    rows = [
        (i, f"http://a.test/{i}", make_non_semantic_page("a", text))
        for i, text in enumerate(articles)
    ]
    texts = extract_main_text(make_df(spark, PAGE_SCHEMA, rows), broadcast_bytes=0)
    exchanges = re.findall(r"\) Exchange\nInput.*", explain_plan(texts, capsys))
    assert len(exchanges) == 2 and not any("html" in exchange for exchange in exchanges)
    assert_same_rows(texts.select("page_id", "text"), list(enumerate(articles)))


def test_handles_edge_case_pages(spark):
    numbers = [str(number) for number in range(40_000)]
    rows = [
        (1, None, "<p>no address"),
        (1, None, "<p>no address"),
        (2, "http://a.test/", None),
        (None, "http://a.test/", ""),
        (3, "http://b.test/long", "<div>shared<div>" + "<div>".join(numbers)),
        (4, "http://b.test/short", "<div>shared<div>its own words"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "text", "host", "page", "shared"
    )
    texts = ["no address", "no address", "", "", " ".join(numbers), "its own words"]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages).drop("shared_lines"), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()
