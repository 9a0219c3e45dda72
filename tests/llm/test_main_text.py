"""Test main text extraction. All pages, including notices and reader comments, are synthetic."""

import html
import math
import random
import re
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from ledgerpulse.llm.main_text import ScoredPage, extract_main_text, main_text
from ledgerpulse.llm.queries import page_text, read_table
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import TextGenerator, with_clashing_columns
from tests.support import collect_by_key, collect_records, sample_folder

FIRST, SECOND, THIRD, CHATTER = (TextGenerator(seed).prose(60) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{PARAGRAPHS}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>
        <h1>Title</h1></header>{PARAGRAPHS}<footer>Tags</footer></article><section id=comments>
        <article><p>{CHATTER * 9}</article></section></main><aside>{CHATTER}</aside>""",
    "classes": f"""<div class="page has-sidebar"><div id=cookieNotice>{CHATTER[:40]}</div>
        <div class=post>{ARTICLE_HTML}<div class=share-bar>Share this</div></div>
        <div class=sidebar><p>{CHATTER[:99]}</div></div><div class=site-footer>Imprint</div>""",
    "unmarked": f"""<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div><div>All rights reserved. <a>Terms</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "title_apart": f"<div><h1>Title</h1><div>{PARAGRAPHS}</div></div><div>Imprint</div>",
    "split": f"""<div><h1>Title</h1><div class=text><p>{FIRST}<p>{SECOND}</div><div>Buy now</div>
        <div class=text><p>{THIRD}</div></div><ul>{LINKS}</ul>""",
    "in_a_form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><button>Go</button></form>",
    "interrupted": f"""<article><h1>Title</h1><p>{FIRST}<div class=ad>{CHATTER}</div>
        <script>w("<p>no</p>")</script><p>{SECOND}<span hidden>no</span><ul>{LINKS}</ul>
        <form><label>Mail</label><input></form><!-- <p>no --><p>{THIRD}""",
    "unmarked_comments": f"""<div><div>{ARTICLE_HTML}</div><div><h3>3 thoughts</h3>
        {f'<div><a>Reader</a><p>{CHATTER[:80]}</p><a>Reply</a></div>' * 3}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Tab</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert main_text(page) == f"Title {FIRST} {SECOND} {THIRD}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n&lt;i&gt;&nbsp;&#233;&#x1F600; un<b>cut</b><br>x",
            "a&b <i> é😀 uncut x",
        ),
        (
            "<article><h1>A</h1><p><b>b<br><p>c <a>d</a></article><p>Longer than it all",
            "A b c d",
        ),
        ("<div>a<p>b</p>c<ul><li>d<li>e</ul></div>", "a b c d e"),
        ("<div><b><p>a</b>b</p></span></i>c<![if x]></div>", "ab c"),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (f"<nav>{LINKS}</nav><article></article><footer>Imprint</footer>", ""),
        ("<script>never closed", ""),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "opening",
    [
        '<article class="post category-social">',
        '<main><article class="post has-comments">',
        '<div class="content no-sidebar">',
        '<div class="widget">',
        "<form>",
    ],
)
def test_keeps_densest_subtree_despite_boilerplate_hints(opening):
    page = f"<ul>{LINKS}</ul><div>Welcome</div>{opening}<h2>Title</h2>{PARAGRAPHS}"
    assert main_text(page) == f"Title {FIRST} {SECOND} {THIRD}"


def test_keeps_dense_blocks_and_whole_sentences_despite_boilerplate_hints():
    page = f"""<article>{ARTICLE_HTML}<section id="related-work"><h2>Related work</h2><p>{CHATTER * 2}
        </section><div class="share-this">Share</div><p>See <a class="related-link">this</a> too.
        <p><span class=ad>Buy <b>now</b></span></article>"""
    assert (
        main_text(page)
        == f"{main_text(ARTICLE_HTML)} Related work {CHATTER * 2} See this too."
    )


def test_density_threshold_selects_content_outside_densest_subtree():
    sparse = "".join(f"<p>{word}" for word in CHATTER.split() * 2)
    page = f"""<div><div>{ARTICLE_HTML}</div></div><section><div><p>{CHATTER}<p>{FIRST}</div></section>"""
    assert main_text(page) == f"{main_text(ARTICLE_HTML)} {CHATTER} {FIRST}"
    assert main_text(
        f"<div>{ARTICLE_HTML * 2}</div><section>{sparse}</section>"
    ) == main_text(ARTICLE_HTML * 2)


def reference_density(element: ElementTree.Element, page: ElementTree.Element) -> float:
    """Compute composite text density directly from a parsed tree using the published formula."""

    def count_chars(root: ElementTree.Element) -> tuple[int, int]:
        return len("".join(root.itertext())), sum(
            len(link.text) for link in root.iter("a")
        )

    (chars, link_chars), (page_chars, page_link_chars) = count_chars(
        element
    ), count_chars(page)
    n_tags = len(list(element.iter())) - 1 or 1
    n_links = len(list(element.iter("a"))) or 1
    link_ratio = max(page_link_chars / page_chars, 0.1)
    base = math.log(
        chars / (chars - link_chars or 1) * link_chars + link_ratio * chars + math.e
    )
    return (
        chars
        / n_tags
        * math.log(chars / (link_chars or 1) * n_tags / n_links)
        / math.log(base)
    )


def random_block(rng: random.Random, depth: int) -> str:
    def generate_paragraph() -> str:
        inline = (
            f"<{tag}>{'y' * rng.randint(1, 30)}</{tag}>"
            for tag in rng.choices("ab", k=3)
        )
        return f"<p>{'x' * rng.randint(1, 400)}{''.join(inline) * rng.randrange(2)}</p>"

    children = [random_block(rng, depth - 1) for _ in range(rng.randint(0, depth))]
    return f"<div>{''.join(children + [generate_paragraph() for _ in range(rng.randint(2, 4))])}</div>"


@pytest.mark.parametrize("seed", range(10))
def test_page_scoring_matches_reference_formula(seed):
    markup = random_block(random.Random(seed), 3)
    root = ElementTree.fromstring(f"<body>{markup}</body>")
    page = ScoredPage(markup)
    elements = [element for element in root.iter() if element.tag not in ("a", "b")]
    blocks = [node for node in page.nodes if node.tag]
    density = {element: reference_density(element, root) for element in elements}
    assert [page.density[node] for node in blocks] == pytest.approx(
        list(density.values())
    )

    density_sums = {div: sum(map(density.get, div)) for div in root.iter("div")}
    actual_sums = [page.sums[node] for node in blocks if node.tag == "div"]
    assert actual_sums == pytest.approx(list(density_sums.values()))
    densest = max(density_sums, key=density_sums.get)
    assert blocks.index(page.heart) == elements.index(densest)
    path = [element for element in elements if densest in element.iter()]
    assert page.threshold == pytest.approx(min(map(density.get, path)))


def test_extracts_sample_articles_using_density_alone():
    pages = pq.read_table(f"{sample_folder('sf0.1')}/pages.parquet")["html"].to_pylist()
    stripped_pages = (
        re.sub(r"<(/?)(nav|article|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert list(map(main_text, stripped_pages)) == list(map(main_text, pages))


def test_handles_deeply_nested_and_very_long_pages():
    assert main_text("<div><span>" * 20_000 + "deep") == "deep"
    assert main_text(f"<article>{f'<p><b>{FIRST}' * 20_000}") == " ".join(
        [FIRST] * 20_000
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a")]
    pages = with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, html string"), "text"
    )
    assert [row["text"] for row in collect_records(extract_main_text(pages))] == [
        "",
        "",
        "a",
        "a",
    ]
    assert not collect_records(extract_main_text(pages.limit(0)))


def test_extracts_article_text_from_sample_pages(spark):
    pages = collect_by_key(
        read_table(spark, sample_folder("sf0.1"), "pages"), "page_id", "html"
    )
    for row in collect_records(page_text(spark, sample_folder("sf0.1"))):
        article = re.search("(?s)<article>(.*)</article>", pages.pop(row["page_id"]))[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["text"], row["n_chars"]) == (text, len(text))
    assert not pages
