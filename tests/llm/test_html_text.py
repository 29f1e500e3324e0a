import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofund.llm import queries
from macrofund.llm.html_text import article_text, extract_articles
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

# These pages, including their notices and reader comments, are synthetic test data.
PARAGRAPHS = [f"{random_text(n, 25)}, {random_text(-n, 20)}." for n in range(1, 7)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
TAGS = "p a b li td tr h1 div nav form article header script br body".split()
ARTICLE = "\n\n".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 6)}</a>' for n in range(30))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader</b><p>{random_text(n, 90)}, indeed, yes.</p></div>"
    for n in range(20)
)
ASIDE = f"<p>{random_text('aside', 20)}, and more.</p>"


def wrap_paragraph_groups(prefix: str, suffix: str, size: int) -> str:
    parts = [f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS]
    return "".join(
        prefix + "".join(parts[i : i + size]) + suffix for i in range(0, 6, size)
    )


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside>{ASIDE}</aside></main><footer>{ASIDE}</footer>",
    "named": f'<div id="cookieNotice">{ASIDE}</div><div class="page has-sidebar">'
    f'<div class="post-body">{BODY}</div><div class="sidebar">{ASIDE * 30}</div></div>',
    "nameless": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{ASIDE}</div></div><div>© Us</div>",
    "compound names": f'<div class="commentary">{BODY}<div class="topnav">{ASIDE}</div></div>'
    f'<div id="commentlist">{COMMENTS_HTML}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{ASIDE}</table>",
    "comments": f'<div>{BODY}</div><section id="comments"><article>{COMMENTS_HTML}</article></section>',
    "headed comments": f"<div>{BODY}</div><div><h3>20 Comments</h3>{COMMENTS_HTML}</div>",
    "nameless comments": f"<div>{BODY}</div><div><h3>Your turn</h3>{COMMENTS_HTML}</div>",
    "listed comments": f"<div>{BODY}</div><ol>{COMMENTS_HTML.replace('div>', 'li>')}</ol>",
    "comments beside it": f"<div><div>{BODY}</div>{COMMENTS_HTML}</div>",
    "interrupted": "<article>"
    + wrap_paragraph_groups("", f'<div class="ad-slot">{ASIDE}</div>', 2)
    + LINKS
    + f"<form>{ASIDE}<button>Go</button></form><p hidden>x</p><script>'</p>'</script></article>",
    "two parts": "<div>"
    + wrap_paragraph_groups('<div class="x1">', "</div>", 5)
    + f"<div>{ASIDE}</div></div>",
    "wrapped parts": "<div>"
    + wrap_paragraph_groups("<section><div>", "</div></section>", 1)
    + f"</div>{LINKS}",
    "line breaks": f"{LINKS}<div>{'<br> <br>'.join(PARAGRAPHS)}</div>",
    "inside a form": f'<form><nav>{LINKS}</nav><div id="content">{BODY}</div></form>',
    "unclosed": f"<nav>{LINKS}<article>{BODY.replace('</p>', '<b>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert article_text(page) == ARTICLE


def test_preserves_block_order_and_text():
    page = """<article><header><h1> A &amp;lt; B </h1><p>Posted today</p></header>
        loose <i>te</i>xt<p>x</p><!-- no --><ul><li>caf&eacute;&#33;<li>&#x1F642;&nbsp; two</ul>
        <pre>a\n\tb</pre><p>one<br>line, <a href="/">mostly a long link</a></p>tail</article>"""
    blocks = ["A &lt; B", "loose text", "x", "café!", "🙂 two", "a b"]
    assert article_text(page).split("\n\n") == [
        *blocks,
        "one line, mostly a long link",
        "tail",
    ]


def test_prefers_text_under_headline_over_longer_unlabelled_comments():
    comments = f"<div><b>Reader</b>{BODY}</div>" * 3
    page = f'<div><h1 id="social-life">Title</h1>{BODY}</div><div>{comments}</div>'
    assert article_text(page) == f"Title\n\n{ARTICLE}"


@pytest.mark.parametrize(
    "page",
    [
        "<div>{body}<ol>{steps}</ol></div>",
        "<article><div>{body}</div><ol>{steps}</ol></article>",
        "<div><h1>Title</h1><div>{body}</div><ol>{steps}</ol></div>",
        "<div><p>Welcome, reader.</p></div><div><ol>{steps}</ol></div>",
    ],
)
def test_labelled_article_sections_are_not_classified_as_comments(page):
    steps = "".join(
        f"<li><b>Step {n}</b><p>{random_text(n, 40)}.</p></li>" for n in range(5)
    )
    assert article_text(page.format(body=BODY, steps=steps)).count("Step ") == 5


@pytest.mark.parametrize(
    "ending", ['<a href="/x', "<!-- <p>old</p>", "<script>if (a>b)", "<a "]
)
def test_truncated_page_does_not_leak_markup(ending):
    assert article_text(f"<p>1 < 2 &amp; 3{ending * 50_000}") == "1 < 2 & 3"


def test_returns_empty_text_without_article_and_first_article_on_tie():
    assert (
        article_text(f'<nav>{LINKS}</nav><div class="notice">{ASIDE}</div>{LINKS}')
        == ""
    )
    assert (
        article_text('<article class="a">one</article><article>two</article>') == "one"
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TAGS).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} class=post href>"]
            )
        )
        | st.sampled_from(
            ["<![x", "<!--", "<?", "&#", "&#x110000;", "Comments", "<", ">"]
        )
        | st.text(max_size=5),
        max_size=30,
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    blocks = article_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_long_and_duplicate_pages_and_conflicting_columns(spark):
    expected = [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("plain", "plain"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        (BODY * 3000, "\n\n".join([ARTICLE] * 3000)),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "html string"), "text"
    )
    assert_same_rows(extract_articles(pages), [(*row, "decoy") for row in expected])
    assert extract_articles(pages.limit(0)).collect() == []


def test_extracts_expected_articles_from_sample(spark, sample):
    expected = []
    for row in read_sample_rows(sample, "pages"):
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]+>", "", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    result = queries.article_texts(spark, sample)
    assert get_executed_plan(result).count(
        "extract("
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, expected)
