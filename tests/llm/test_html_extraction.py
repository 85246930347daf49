"""Test that the min cut is optimal and separates article text from boilerplate. All pages are synthetic."""

import html
import re
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.html_blocks import read_page
from halfstar.llm.html_extraction import ContentExtractor
from halfstar.llm.html_features import extract_block_features
from halfstar.llm.html_practice import generate_synthetic_pages
from halfstar.llm.min_cut import find_min_cut_source_side
from halfstar.llm.queries import main_text
from halfstar.llm.tables import read_corpus
from halfstar.sources.tables import create_small_table
from tests.support import assert_same_rows

NODES = 6
HTML_FRAGMENTS = """<p> </p> <li> <td> <tr> <a> </a> <svg> <br> <![ <!-- < > &# & x x <script> <button> <div> </div> <h1>
    <article> <b> </b> </br> <main> <nav> </button> <foreignObject> </svg> <h2>Comments"""
FIRST_PARAGRAPH = "The river rose in the night and the town woke to water in every street, as it had not for sixty years."
SECOND_PARAGRAPH = "By noon the boats were out, and nobody who had lived through the last flood thought it would end soon."
NAV_MENU = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
READER_COMMENT = "I was there and I can tell you that it was far worse than this piece makes out, believe me."
format_panel = '<div class="builder-widget"><div class="builder-widget-container">{}</div></div>'.format
format_section = "<section><h2>{}</h2><p>{}</p></section>".format

PAGES = {
    "marked up": (
        f"""<html><head><title>Site</title><script>var t="</p>";</script><style>p{{}}</style></head>
        <body class="has-sidebar"><header><h1>The Daily</h1><p>{SECOND_PARAGRAPH}</p></header><nav><ul>{NAV_MENU}</ul></nav>
        <div id="cookieNotice"><p>{SECOND_PARAGRAPH}</p></div><div>Read by thousands every day.</div>
        <article class="tag-social"><header><h1>Flood &amp; fear</h1></header><p><b>{FIRST_PARAGRAPH}<br><p>Ok
        <div class="ad-slot"><p>{FIRST_PARAGRAPH}</p></div><ul><li>One<li>Two&nbsp; \n th<i>ree</i></ul><!-- x -->
        <p hidden>{SECOND_PARAGRAPH}</p><p>Go <span class="share">right</span> on<button>Like</button>.</p>
        <form><p>{FIRST_PARAGRAPH}</p></form><section id="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section></article>
        <aside><p>{FIRST_PARAGRAPH}</p></aside><footer>&copy; {SECOND_PARAGRAPH}</footer></body></html>""",
        f"Flood & fear\n{FIRST_PARAGRAPH}\nOk\nOne\nTwo three\nGo right on.",
    ),
    "unmarked": (
        f"""<div><ul>{NAV_MENU}<li>Welcome back, dear reader.{NAV_MENU}</ul></div>
        <div><h2>Flood</h2><div>{FIRST_PARAGRAPH}</div><div>Or not</div><div>{SECOND_PARAGRAPH}</div></div>
        <div><div>2020 Daily</div></div>""",
        f"Flood\n{FIRST_PARAGRAPH}\nOr not\n{SECOND_PARAGRAPH}",
    ),
    "meaningless class names": (
        f"""<div class="a">This site stores small files on your device to remember you.</div><ul>{NAV_MENU}</ul>
        <div class="b"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="c"><div>All rights are reserved by the publisher of this site.</div></div>""",
        f"Flood\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}",
    ),
    "article within main": (
        f"<main><article><p>{FIRST_PARAGRAPH}</p></article><div><p>{SECOND_PARAGRAPH}</p></div></main>",
        FIRST_PARAGRAPH,
    ),
    "link between paragraphs": (
        f'<main><p>{FIRST_PARAGRAPH}</p><div><a href="/map">Map</a></div><p>{SECOND_PARAGRAPH}</p></main>',
        f"{FIRST_PARAGRAPH}\nMap\n{SECOND_PARAGRAPH}",
    ),
    "wrapped in a form": (
        f"<form><ul>{NAV_MENU}</ul><table><tr><td>{FIRST_PARAGRAPH}<td>{SECOND_PARAGRAPH}</table></form>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "malformed": (
        f"</div><![if x]><article><p>{FIRST_PARAGRAPH} 1 < 2 &#x41;&am</b></span>",
        f"{FIRST_PARAGRAPH} 1 < 2 A&am",
    ),
    "wrapper named after the sidebar": (
        f'<div class="content-sidebar-wrap"><article><p>{FIRST_PARAGRAPH}</p></article><aside><p>{SECOND_PARAGRAPH}</p></aside></div>',
        FIRST_PARAGRAPH,
    ),
    "article open to comments": (
        f'<main><article class="post comments-open"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></article></main>',
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "sections named after their topics": (
        f"""<article><p>{FIRST_PARAGRAPH}</p><section id="social-impact"><p>{SECOND_PARAGRAPH}</p></section>
        <h2 id="related-work">Related work</h2><p>{FIRST_PARAGRAPH}</p>
        <section id="advertising"><h2>Advertising</h2><p>{SECOND_PARAGRAPH}</p></section></article>""",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nRelated work\n{FIRST_PARAGRAPH}\nAdvertising\n{SECOND_PARAGRAPH}",
    ),
    "inline names": (
        '<article><p>We use <a id="binary-search">binary search</a> here.</p></article>',
        "We use binary search here.",
    ),
    "title in the header of main": (
        f"<header><h1>The Daily</h1></header><main><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p></main>",
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "title above the article": (
        f"<ul>{NAV_MENU}</ul><h1>Flood</h1><article><p>{FIRST_PARAGRAPH}</p></article>",
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "unclosed drawing": (
        f"<article><p>{FIRST_PARAGRAPH}</p><svg><foreignObject><p>Axis</p></foreignObject><text>1</text><p>{SECOND_PARAGRAPH}</p></article>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "responses": (
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="responses"><p>{SECOND_PARAGRAPH}</p></div></article>',
        FIRST_PARAGRAPH,
    ),
    "comments known by their title": (
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="zq"><h3>1 Comment</h3><p>{SECOND_PARAGRAPH}</p></div></article>',
        FIRST_PARAGRAPH,
    ),
    "comments known by their shape": (
        f'<article><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><div class="zq">{f"<div><b>Ann, 2 May</b><p>{SECOND_PARAGRAPH}</div>" * 3}',
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "more comments than article": (
        f'<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div id="comments"><article>{f"<p>{SECOND_PARAGRAPH}" * 40}</article></div>',
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "furniture amid paragraphs": (
        f"""<article><p>{FIRST_PARAGRAPH}</p><div class="ad">{SECOND_PARAGRAPH}</div><p>{FIRST_PARAGRAPH}</p><p class="newsletter-signup">{SECOND_PARAGRAPH}</p>
        <aside>{SECOND_PARAGRAPH}</aside><div class="c-promo--wide"><p>{SECOND_PARAGRAPH}</p></div><cookie-banner>{SECOND_PARAGRAPH}</cookie-banner>
        <p>{FIRST_PARAGRAPH}</p><footer><p>{SECOND_PARAGRAPH}</p></footer></article>""",
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "tables, quotes and code": (
        f"""<article><p>{FIRST_PARAGRAPH}</p><table><tr><th>Year<th>Level<tr><td>1962<td>9</table><blockquote>Oh.</blockquote>
        <pre>x = <span class="comment">1</span></pre><figure><figcaption>The weir</figcaption></figure></article>""",
        f"{FIRST_PARAGRAPH}\nYear\nLevel\n1962\n9\nOh.\nx = 1\nThe weir",
    ),
    "sections of main": (
        f"""<main><h1>Flood</h1><section><h2>One</h2><p>{FIRST_PARAGRAPH}</section><section><h2>Two</h2><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        </section><section><h2>Three</h2><p>End.</p></section></main>""",
        f"Flood\nOne\n{FIRST_PARAGRAPH}\nTwo\n{SECOND_PARAGRAPH}\n{SECOND_PARAGRAPH}\nThree\nEnd.",
    ),
    "page builder": (
        f"<nav>{NAV_MENU}</nav><article>{format_panel('<h1>Flood</h1>')}{format_panel(f'<p>{FIRST_PARAGRAPH}')}{format_panel(f'<p>{SECOND_PARAGRAPH}')}</article>",
        TEXT,
    ),
    "stanzas": (
        '<article><h1>Rain</h1><div class="verse">It fell<br>and fell</div><div class="verse">It rose<br>and rose',
        "Rain\nIt fell\nand fell\nIt rose\nand rose",
    ),
    "table layout": (
        f"<table><tr><td><a>Home</a> | <a>News</a><tr><td><ul>{NAV_MENU}</ul><td>{ARTICLE}<tr><td>Copyright 2001 Daily",
        TEXT,
    ),
    "unclosed link target": (
        f'<nav>{NAV_MENU}</nav><article><a name="top">{ARTICLE}</article>',
        TEXT,
    ),
    "unclosed menu": (
        f"<header><nav><ul>{NAV_MENU}</ul><main><article>{ARTICLE}</main><footer>{READER_COMMENT}</footer>",
        TEXT,
    ),
    "bold ends inside a paragraph": (
        f"<article><b><p>{FIRST_PARAGRAPH}</b> Yes.</p><p>{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH} Yes.\n{SECOND_PARAGRAPH}",
    ),
    "span ends inside the article": (
        f"<span><article><p>{FIRST_PARAGRAPH}</p></span><p>{SECOND_PARAGRAPH}</article>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "line break as an end tag": (
        f"<article><p>{FIRST_PARAGRAPH}</br>{SECOND_PARAGRAPH}</p></article>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "fallback content": (
        f"<article>{ARTICLE}<noembed>No</noembed><noframes>No frames</noframes></article>",
        TEXT,
    ),
    "loose comments": (
        f"<article>{ARTICLE}<h2>Comments</h2><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></article>",
        TEXT,
    ),
    "chapter on comments": (
        f"<article>{ARTICLE}<h2>Names</h2><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}<h2>Tests</h2><p>{FIRST_PARAGRAPH}</article>",
        f"{TEXT}\nNames\n{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}\nTests\n{FIRST_PARAGRAPH}",
    ),
    "section on comments": (
        f"<article>{ARTICLE}{format_section('Names', FIRST_PARAGRAPH)}{format_section('Comments', SECOND_PARAGRAPH)}{format_section('Tests', FIRST_PARAGRAPH)}</article>",
        f"{TEXT}\nNames\n{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}\nTests\n{FIRST_PARAGRAPH}",
    ),
    "comments between a section and the reply form": (
        f"<article>{ARTICLE}{format_section('Names', FIRST_PARAGRAPH)}{format_section('Comments', READER_COMMENT)}{format_section('Leave a reply', READER_COMMENT)}",
        f"{TEXT}\nNames\n{FIRST_PARAGRAPH}",
    ),
    "counted comments between sections": (
        f"<article>{ARTICLE}{format_section('Names', FIRST_PARAGRAPH)}{format_section('2 Comments', READER_COMMENT)}{format_section('Tests', FIRST_PARAGRAPH)}",
        f"{TEXT}\nNames\n{FIRST_PARAGRAPH}\nTests\n{FIRST_PARAGRAPH}",
    ),
    "article about comments": (
        f"<article><h1>Comments</h1><p>{FIRST_PARAGRAPH}</p></article>",
        f"Comments\n{FIRST_PARAGRAPH}",
    ),
    "comments as nested articles": (
        f"<article>{ARTICLE}<section>{f'<article><p>{READER_COMMENT}</article>' * 2}",
        TEXT,
    ),
    "compound names": (
        f'<article>{ARTICLE}<ol class="commentlist"><li><p>{READER_COMMENT}</ol></article>',
        TEXT,
    ),
    "names for screen readers": (
        f'<article>{ARTICLE}<div aria-label="Comments"><p>{READER_COMMENT}</div><div aria-label="Advertisement"><p>{READER_COMMENT}',
        TEXT,
    ),
    "labels of furniture": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div>Advertisement</div><p>{SECOND_PARAGRAPH}</p><h3>Share this:</h3></article>",
        TEXT,
    ),
    "two articles": (
        f"<article><p>{FIRST_PARAGRAPH}</article><article><p>{SECOND_PARAGRAPH}</article>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "only furniture": (
        f'<nav>{NAV_MENU}</nav><div class="ad">{SECOND_PARAGRAPH}</div><article></article><footer>{FIRST_PARAGRAPH}</footer>',
        "",
    ),
    "padded reference": (
        f"<p>{FIRST_PARAGRAPH}&#{'0' * 5000}65;&#{'0' * 5000};",
        f"{FIRST_PARAGRAPH}A\ufffd",
    ),
    "huge reference": (
        f"<p>{FIRST_PARAGRAPH}&#{'9' * 5000};",
        f"{FIRST_PARAGRAPH}\ufffd",
    ),
    "endless tag": (f"<p>{FIRST_PARAGRAPH}" + '<a b="' * 50_000, FIRST_PARAGRAPH),
    "endless comment": (f"<p>{FIRST_PARAGRAPH}" + "<!--" * 50_000, FIRST_PARAGRAPH),
    "endless misnesting": (
        "<b>" * 30_000 + f"<p>{FIRST_PARAGRAPH}" + "</b>" * 60_000,
        FIRST_PARAGRAPH,
    ),
    "only a menu": (f"<ul>{NAV_MENU}</ul>", ""),
    "long and deep": (
        "<article>" + f"<div><p>{FIRST_PARAGRAPH}" * 30_000,
        "\n".join([FIRST_PARAGRAPH] * 30_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extractor(spark):
    return ContentExtractor.fit(generate_synthetic_pages(spark))


@pytest.fixture(scope="module")
def extracted(spark, extractor):
    return extract_texts(
        spark, extractor, {name: page for name, (page, _) in PAGES.items()}
    )


def extract_texts(spark, extractor, pages):
    pages_df = create_small_table(spark, pages.items(), "name STRING, html STRING")
    return dict(extractor.extract(pages_df).select("name", "text").collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_min_cut_smoothing_corrects_classifier_errors(spark, extractor):
    def compute_accuracy(model):
        held_out_df = generate_synthetic_pages(
            spark, 600, first_seed=10**6
        ).withColumnRenamed("text", "truth")
        return (
            model.extract(held_out_df).selectExpr("avg(int(text = truth))").first()[0]
        )

    unsmoothed = replace(extractor, smoothness=0)
    name = "link between paragraphs"
    assert (
        extract_texts(spark, unsmoothed, {name: PAGES[name][0]})[name]
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert compute_accuracy(extractor) > max(0.75, compute_accuracy(unsmoothed) + 0.01)


def test_learns_site_specific_class_names_from_labelled_pages(spark, extractor):
    template = '<article><p>{0}<div class="plauderecke"><p>{1}</div><div class="infokasten"><p>{2}</div><p>{0}</article>'
    site_pages = [
        (
            template.format(
                f"{n} {FIRST_PARAGRAPH}", SECOND_PARAGRAPH, FIRST_PARAGRAPH
            ),
            f"{n} {FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{n} {FIRST_PARAGRAPH}",
        )
        for n in range(200)
    ]
    labelled_df = generate_synthetic_pages(spark, 300).union(
        create_small_table(spark, site_pages[1:], "html STRING, text STRING")
    )
    unseen_pages = {"unseen": site_pages[0][0]}
    assert SECOND_PARAGRAPH in extract_texts(spark, extractor, unseen_pages)["unseen"]
    assert (
        extract_texts(spark, ContentExtractor.fit(labelled_df), unseen_pages)["unseen"]
        == site_pages[0][1]
    )


@given(
    st.lists(st.integers(-9, 9), min_size=NODES, max_size=NODES),
    st.lists(
        st.tuples(
            st.integers(0, NODES - 1), st.integers(0, NODES - 1), st.integers(0, 6)
        ),
        max_size=12,
    ),
)
def test_min_cut_cost_matches_brute_force_minimum(terminal_weights, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(find_min_cut_source_side(terminal_weights, edges)) == min(
        map(compute_cost, product([False, True], repeat=NODES))
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=40))
def test_parses_arbitrary_malformed_html(fragments):
    page = read_page("".join(fragments))
    assert all(block.text for block in page.blocks) and len(
        extract_block_features(page)[0]
    ) == len(page.blocks)


def test_handles_duplicate_rows_column_collisions_and_empty_tables(spark, extractor):
    pages_df = create_small_table(
        spark,
        [(None, f"<p>{FIRST_PARAGRAPH}", 7)] * 2,
        "page_id BIGINT, html STRING, text INT",
    )
    assert_same_rows(
        extractor.extract(pages_df).drop("html"), [(None, FIRST_PARAGRAPH, 1, 1)] * 2
    )
    assert extractor.extract(pages_df.limit(0)).collect() == []
    for insufficient_train_df in (pages_df, pages_df.limit(0)):
        assert_same_rows(
            ContentExtractor.fit(insufficient_train_df)
            .extract(pages_df)
            .select("text"),
            [("",)] * 2,
        )


def test_report_returns_article_text_for_each_page(spark, medium_dir):
    expected = []
    for page in read_corpus(spark, medium_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(main_text(spark, medium_dir), expected)
