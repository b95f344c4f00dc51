"""Tests for main-text extraction. All sites and pages, including malformed ones, are synthetic."""

import re
from html import unescape
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import wrappers
from isotherm.llm.dom import Node, parse
from isotherm.llm.extraction import extract_main_text
from isotherm.llm.queries import page_texts, read_table
from isotherm.llm.wrappers import Wrapper, match_trees
from tests.llm import corpora
from tests.llm.corpora import generate_prose, normalize_rows

SCHEMA = "page_id long, url string, html string"


def forests_of(children):
    labels = st.sampled_from("ab")
    return st.lists(
        st.builds(Node, st.just("div"), labels, children=children), max_size=4
    )


FORESTS = st.recursive(st.just([]), forests_of, max_leaves=12)


def extract_main_texts(*pages):
    trees = [parse(page) for page in pages]
    wrapper = Wrapper(trees)
    return [wrapper.main_text(tree) for tree in trees]


def article(page_id):
    blocks = [
        f"Story {page_id}",
        *(generate_prose((page_id, n), 30) for n in range(1 + page_id % 3)),
    ]
    return f"<h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}", " ".join(blocks)


def make_unlabeled_page(page_id, class_names="abcde"):
    """Build a page without semantic markup, so only tree alignment can identify its content."""
    blocks = [
        f"<a href=/{page_id}>Home</a> <a href=/>Page {page_id}</a>",
        generate_prose("a notice longer than any story", 200),
        f"{article(page_id)[0]}<p>Tell your friends!",
        f"<p>Buy item {page_id} today",
        "All rights reserved",
    ]
    class_attrs = [f" class={name}" for name in class_names] or [""] * len(blocks)
    return "".join(
        f"<div{attr}>{block}</div>" for attr, block in zip(class_attrs, blocks)
    )


def brute_force_max_matching(left, right):
    if not left or not right:
        return 0
    candidate_scores = [
        brute_force_max_matching(left[1:], right),
        brute_force_max_matching(left, right[1:]),
    ]
    if left[0].label == right[0].label:
        child_score = brute_force_max_matching(left[0].children, right[0].children)
        candidate_scores.append(
            1 + child_score + brute_force_max_matching(left[1:], right[1:])
        )
    return max(candidate_scores)


@settings(deadline=None)
@given(FORESTS, FORESTS)
def test_tree_matching_equals_brute_force(left, right):
    def count_matches(matches):
        return sum(1 + count_matches(child_matches) for _, _, child_matches in matches)

    score, matches = match_trees(left, right)
    assert score == count_matches(matches) == brute_force_max_matching(left, right)


@settings(deadline=None, max_examples=300)
@given(FORESTS, FORESTS)
def test_finds_maximum_matching_with_zero_initial_band_width(left, right):
    with patch.object(wrappers, "FIRST_BAND", 0):
        assert match_trees(left, right)[0] == brute_force_max_matching(left, right)


def test_matches_large_subtree_moved_from_first_to_last_position():
    block = f"<div>{'<p>a' * 150}</div>"
    paragraphs = "<p>b</p>" * 100
    score, matches = match_trees(
        parse(block + paragraphs).children, parse(paragraphs + block).children
    )
    assert (score, [match[:2] for match in matches]) == (151, [(0, 100)])


@pytest.mark.parametrize("ending", ["", "<h{0}></h{0}>"], ids=["last", "followed"])
def test_removes_shared_boilerplate_despite_one_long_page(ending):
    block_counts = [6, 6, 6, 100, 6, 6, 6, 6]
    articles = [
        [generate_prose((page_id, n), 10) for n in range(count)]
        for page_id, count in enumerate(block_counts)
    ]
    author_bio = "<div class=bio><p>About the author</p></div>"
    pages = [
        f"<article><h1>{'<p>'.join(blocks).replace('<p>', '</h1><p>', 1)}{author_bio}"
        f"{ending.format(2 + page_id % 4)}</article>"
        for page_id, blocks in enumerate(articles)
    ]
    assert extract_main_texts(*pages) == [" ".join(blocks) for blocks in articles]


def test_query_extracts_article_text_from_each_page(spark, sources):
    expected = []
    for page in read_table(spark, sources["medium"], "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(page_texts(spark, sources["medium"]).collect()) == sorted(expected)


@pytest.mark.parametrize("names", ["abcde", ""], ids=["classes", "bare"])
def test_treats_constant_nodes_and_minor_slots_as_boilerplate(names):
    pages = [make_unlabeled_page(page_id, names) for page_id in range(6)]
    assert extract_main_texts(*pages) == [article(page_id)[1] for page_id in range(6)]


def test_optional_block_does_not_shift_alignment():
    pages = [
        f"<div class=z>Sale {n}</div>" * (n % 2) + make_unlabeled_page(n)
        for n in range(6)
    ]
    assert extract_main_texts(*pages) == [article(page_id)[1] for page_id in range(6)]


@pytest.mark.parametrize("pages", [1, 8])
@pytest.mark.parametrize(
    "around", ["<div class=k>{}</div>", "{}"], ids=["boxed", "loose"]
)
def test_excludes_unmarked_comments_even_when_longer_than_article(pages, around):
    def make_page(page_id):
        comments = (
            f"<h4>Reader {n}</h4><p>{generate_prose((n, page_id, 0), 25)}"
            for n in range(4 + page_id)
        )
        comments_html = around.format(
            "".join(f"<div class=r>{comment}</div>" for comment in comments)
        )
        return f"<div class=w><div class=m>{article(page_id)[0]}</div>{comments_html}</div>"

    assert extract_main_texts(*map(make_page, range(pages))) == [
        article(page_id)[1] for page_id in range(pages)
    ]


def test_extracts_all_article_sections_from_layout_table():
    def make_paragraphs(page_id):
        return [
            generate_prose((page_id, n), 10 + 30 * n) for n in range(2 + page_id % 3)
        ]

    def render_sections(page_id):
        return "".join(
            f"<div class=s><p>{p}</div><div class=x>Buy!</div>"
            for p in make_paragraphs(page_id)
        )

    table_template = "<table><tr><td><a>Menu</a><td>{}<td>Offer {}</table>"
    pages = [
        table_template.format(render_sections(page_id), page_id) for page_id in range(6)
    ]
    assert extract_main_texts(*pages) == [
        " ".join(make_paragraphs(page_id)) for page_id in range(6)
    ]


def test_duplicate_articles_and_shared_sentence_are_not_boilerplate():
    html, text = article(2)
    assert (
        extract_main_texts(
            *[f"<div class=ad>{n}</div><div>{html}</div>" for n in range(9)]
        )
        == [text] * 9
    )
    pages = [f"<article><p>Same.<p>Own {page_id}</article>" for page_id in range(2)]
    assert extract_main_texts(*pages) == ["Same. Own 0", "Same. Own 1"]


def test_removes_boilerplate_from_single_page():
    page = f"""<header><h1>Site</h1></header><nav><a>Home</a></nav><div id=cookie-bar>Accept?</div>
        <div class="page has-sidebar"><main><article><header><h1>Title</h1></header><p>Body.
        <div class="ad wide">Buy!</div><p hidden>Secret<form><button>Send</button></form><p>End.
        </article><section id=comments><article>{generate_prose("comment")}</article></section></main>
        <aside><article>{generate_prose("teaser")}</article></aside></div><footer>Imprint</footer>"""
    assert extract_main_texts(page) == ["Title Body. End."]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<P>a<B>b</b>c<br>d\n\t e</P><p>f", "abc d e f"),
        ("&lt;f&gt; &amp;amp; &#233;&#x1F321;", "<f> &amp; é\N{THERMOMETER}"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            "a",
        ),
        ('<p title=\'a>b\' id="c>d">1 < 2 > 0<p>cut <a href="off', "1 < 2 > 0 cut"),
        ("<div>a<p>b</p>c</div></div></span>d", "a b c d"),
        (
            "<article><ul><li>a<li><a>b</a></ul><table><tr><td>c<tr><td>d</table>e",
            "a b c d e",
        ),
        ("<form><h1>Whole page</h1><p>in a form</form>", "Whole page in a form"),
        ("<div class=sidebar-left><article class=comments-open><h1>a</h1><p>b", "a b"),
        ("<p>a<script>never closed<p>b", "a"),
    ],
)
def test_extracts_expected_text_from_html_snippets(html, text):
    assert extract_main_texts(html) == [text]


def test_preserves_all_text_in_deeply_nested_and_long_pages():
    numbers = [str(number) for number in range(5000)]
    nested_page = "<article>" + "".join(f"<div>{number}" for number in numbers)
    long_page = "<article>" + "".join(f"<div><p>{number}</div>" for number in numbers)
    assert (
        extract_main_texts(nested_page, long_page, f"<article><h2></h2>{long_page}")
        == [" ".join(numbers)] * 3
    )


def test_splits_large_host_and_processes_hosts_independently(spark):
    rows = [
        (n, f"http{'s' * (n % 2)}://Big.example:80/{n}", make_unlabeled_page(n))
        for n in range(300)
    ]
    rows.append(
        (300, "https://other.example/", "<div class=e>All rights reserved</div>")
    )
    result = sorted(extract_main_text(corpora.table(spark, rows, SCHEMA), 30).collect())
    assert result.pop().text == "All rights reserved"
    assert [row.text for row in result] == [article(n)[1] for n in range(300)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "<p>a"),
        (2, None, "<p>a"),
        (None, "x.example", None),
        (3, "", ""),
    ]
    rows += [(4, "//y.example", "<p>b")] * 300
    pages_df = corpora.with_conflicting_columns(corpora.table(spark, rows, SCHEMA))
    result = extract_main_text(pages_df.selectExpr("*", "1 AS text")).collect()
    assert normalize_rows(result) == normalize_rows(
        (page_id, url, (html or "")[3:]) for page_id, url, html in rows
    )


def test_handles_empty_input(spark):
    assert extract_main_text(corpora.table(spark, [], SCHEMA)).collect() == []
