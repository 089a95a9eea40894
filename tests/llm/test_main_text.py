"""Tests for main text extraction. All pages and URLs are synthetic."""

from functools import reduce
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import main_text
from cabstand.llm.article import extract_article_blocks, build_page_sample
from cabstand.llm.html_blocks import parse_blocks
from cabstand.llm.main_text import extract_main_text, infer_wrappers
from cabstand.llm.wrappers import generalise, render_expression
from cabstand.operators import lookups
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def induce_wrapper(*pages: str) -> list:
    return reduce(generalise, (build_page_sample(parse_blocks(page)) for page in pages))


def make_unmarked_page(page_id: int) -> tuple[str, str]:
    """Return a page without semantic markup and its expected article text. Some articles are very short."""
    blocks = [
        f"Title {page_id}",
        *(text(random_words((page_id, i), 3 + 40 * i)) for i in range(1 + page_id % 4)),
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in random_words(page_id, 2 + page_id % 3)
    )
    teaser = f"<div class='x7'>{text(random_words(-page_id, 12))}</div>" * (
        page_id % 2 == 0
    )
    page = (
        f"<div class='a'><ul>{menu}</ul></div><div class='b'><p>{text(random_words('terms of use', 300))}</p></div>{teaser}"
        f"<div class='c'><h1>{blocks[0]}</h1>{body}<p>Thanks for reading.</p></div>"
    )
    return page, "\n".join(blocks)


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (
            ["<h1>a</h1><p>b</p>", "<h1>c</h1><p>d</p><p>e</p>"],
            "<h1>#text</h1>(<p>#text</p>)+",
        ),
        (["<h1>a</h1><p>b</p>", "<p>c</p>"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<ul></ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</li>)*</ul>"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g<dt>h<dd>i"],
            "(<dt>#text</dt>(<dd>#text</dd>)+)+",
        ),
        (
            ["<div id=post-1>a</div>", "<div id=post-22></div>"],
            "<div.post->(#text)?</div>",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_terms(pages, pattern):
    assert (
        render_expression(induce_wrapper(*pages))
        == render_expression(induce_wrapper(*reversed(pages)))
        == pattern
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a&amp;b&#x20;&lt;i&gt; c<b>d</b>\n\t e<br>f<p><b>1 < 2",
            ["a&b <i> cd e", "f", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><p title="a>b">x<!-- <p>y --><svg><g>z</g></svg>y<style>',
            ["xy"],
        ),
        (
            "<nav>a</nav><div class='ad'>b</div><article></article><footer>c</footer>",
            [],
        ),
        (
            "<p>a<noscript><div>b</div>c</noscript> d</p><div hidden>e</div><p style='display: none'>f",
            ["a d"],
        ),
        (
            "<header><h1>Site</h1></header><div class='page has-sidebar'><article><header><h1>Title</h1></header>"
            "<p>One <a href=x>link</a></p><div class='ad-slot'>Buy</div><table><tr><td>a<td>b</table>"
            "<section id='comments'><article><p>A reader's very long remark</article></section></article>"
            "<aside>More</aside><form>Search</form></div><div class='cookie-notice'>Accept</div>",
            ["Title", "One link", "a", "b"],
        ),
        (
            "<form><div>Menu</div><main><h1>T</h1><section><p>long part</section><section><p>end</section></main>",
            ["T", "long part", "end"],
        ),
        ("a&#" + "1" * 5000 + ";b", ["a\ufffdb"]),
        ("<div>" * 5000 + "<p>deep</p>er", ["deep", "er"]),
    ],
)
def test_single_page_extraction_uses_markup(page, blocks):
    assert (
        extract_article_blocks(parse_blocks(page), induce_wrapper(page))
        == extract_article_blocks(parse_blocks(page), [])
        == blocks
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <h2> </h2> <li> <div> </div> <br> <td> ? ?".split()
            )
        ),
        min_size=1,
    )
)
def test_extraction_preserves_unique_words_in_order_for_arbitrary_markup(page_tokens):
    word_ids = count()
    bodies = [
        [f" word{next(word_ids)} " if token == "?" else token for token in tokens]
        for tokens in page_tokens
    ]
    pages = ["".join(["<article>", *body]) for body in bodies]
    wrapper = induce_wrapper(*pages)
    for page, body in zip(pages, bodies):
        words = [token.strip() for token in body if not token.startswith("<")]
        assert (
            " ".join(extract_article_blocks(parse_blocks(page), wrapper)).split()
            == words
        )


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.MAX_BROADCAST_BYTES])
def test_infers_template_from_pages_of_same_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    urls = [
        "https://news.example/a",
        "HTTP://user@News.Example:8080?b",
        "//news.example#c",
    ]
    pages = table(
        spark,
        (
            (page_id, urls[page_id % 3], make_unmarked_page(page_id)[0])
            for page_id in range(12)
        ),
        PAGES_SCHEMA,
    )
    expected = [(page_id, make_unmarked_page(page_id)[1]) for page_id in range(12)]
    assert_same_rows(extract_main_text(pages).select("page_id", "text"), expected)
    assert_same_rows(infer_wrappers(pages), infer_wrappers(pages.repartition(5)))
    assert (
        "\n".join(extract_article_blocks(parse_blocks(make_unmarked_page(0)[0]), []))
        != expected[0][1]
    )


@pytest.mark.parametrize("max_terms", [3, main_text.MAX_TERMS])
def test_preserves_text_of_edge_case_and_duplicate_pages(spark, monkeypatch, max_terms):
    monkeypatch.setattr(main_text, "MAX_TERMS", max_terms)
    long_article = random_words("long", 20_000)
    duplicates = [
        (5, "http://b.example", f"<div class=ad>{i}</div><h1>Same</h1><p>story")
        for i in range(6)
    ]
    rows = [
        (1, None, None),
        (2, "no address", ""),
        (None, None, "bare"),
        (4, "http://a.example", "<p>".join(long_article)),
    ]
    result = extract_main_text(
        with_conflicting_columns(table(spark, rows + duplicates, PAGES_SCHEMA), "text")
    ).collect()
    assert_conflicting_columns_preserved(result)
    expected = [
        (1, ""),
        (2, ""),
        (None, "bare"),
        (4, "\n".join(long_article)),
        *[(5, "Same\nstory")] * 6,
    ]
    assert_same_rows([(row.page_id, row.text) for row in result], expected)


def test_extracted_text_is_independent_of_wrapper_join_strategy(spark, monkeypatch):
    monkeypatch.setattr(main_text, "MAX_TERMS", 3)
    pages = table(
        spark,
        (
            (page_id, "//news.example", make_unmarked_page(page_id)[0])
            for page_id in range(12)
        ),
        PAGES_SCHEMA,
    )
    expected = [(page_id, make_unmarked_page(page_id)[1]) for page_id in range(12)]
    result = extract_main_text(pages).select("page_id", "text")
    assert_same_rows(result, expected)
    assert_same_rows(result.filter("page_id < 2"), expected[:2])


def test_removes_boilerplate_for_hosts_with_large_pages_or_multiple_templates(spark):
    def make_page(page_id: int, template: str, num_divs: int) -> str:
        class_names = (
            "".join(chr(ord("k") + int(digit)) for digit in str(i))
            for i in range(num_divs)
        )
        boilerplate = "".join(
            f"<div class='{name}'>Fixed</div>" for name in class_names
        )
        return f"<div class='{template}'>{boilerplate}{make_unmarked_page(page_id)[0]}</div>"

    rows = [
        (page_id, "//large.example", make_page(page_id, "x", 1_100))
        for page_id in range(8)
    ]
    rows += [
        (page_id, "//varied.example", make_page(page_id, "xyz"[page_id // 8], 600))
        for page_id in range(24)
    ]
    rows += [
        (page_id, "//small.example", make_page(page_id, "x", 1)) for page_id in range(8)
    ]
    result = extract_main_text(table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "url", "text"
    )
    assert_same_rows(
        result,
        [(page_id, url, make_unmarked_page(page_id)[1]) for page_id, url, _ in rows],
    )


def test_aligns_long_sequence_of_repeated_elements():
    divs = "".join(f"<div class='{name}'>text</div>" for name in "klmno" * 50)
    assert (
        render_expression(induce_wrapper(divs, f"<h2>a</h2>{divs}"))
        == f"(<h2>#text</h2>)?{render_expression(induce_wrapper(divs))}"
    )


def test_removes_boilerplate_inside_long_article():
    lengths = [40, 2, 4, 6, 8]
    articles = [
        [text(random_words((length, i), 20)) for i in range(length)]
        for length in lengths
    ]
    pages = [
        "<p>".join(
            [
                "",
                *blocks[: len(blocks) // 2],
                "Please donate.",
                *blocks[len(blocks) // 2 :],
            ]
        )
        for blocks in articles
    ]
    wrapper = induce_wrapper(*pages)
    assert [
        extract_article_blocks(parse_blocks(page), wrapper) for page in pages
    ] == articles


def test_prefers_short_article_over_long_boilerplate():
    boilerplate = "".join(
        f"<p>{text(random_words(('terms', i), 30))}" for i in range(40)
    )
    articles = [
        [f"Title {page_id}", text(random_words(page_id, 10))] for page_id in range(5)
    ]
    pages = [
        f"<div class='b'>{boilerplate}</div><div class='c'><h1>{title}</h1><p>{body}</div>"
        for title, body in articles
    ]
    wrapper = induce_wrapper(*pages)
    assert [
        extract_article_blocks(parse_blocks(page), wrapper) for page in pages
    ] == articles


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
