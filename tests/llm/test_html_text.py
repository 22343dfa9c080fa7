"""Test main text extraction on held-out and hand-written HTML pages. All pages are synthetic."""

import pytest

from callpulse.llm.html_blocks import FEATURES, flatten
from callpulse.llm.html_examples import generate_example_pages
from callpulse.llm.html_text import extract_main_text, fit_block_tree
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    collect_sorted_rows,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose by two metres overnight, and the lower town was cleared before dawn without any injuries."
SECOND_PARAGRAPH = "Engineers expect the water to fall by Friday, although the old bridge will stay closed for another month."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2 class='sub-header'>Outlook</h2><p>{SECOND_PARAGRAPH}<p>More soon.</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nOutlook\n{SECOND_PARAGRAPH}\nMore soon."
MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
READER_COMMENT = "I have lived here for forty years and have never seen anything like it, so thanks to all who helped."
PAGES = {
    "semantic": f"""<title>Flood</title><header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article>{BODY}
        <aside>Try our new app today</aside></article><section id="comments"><article><p>{READER_COMMENT * 9}</article>
        </section></main><footer>All rights reserved.</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">We use cookies on this site.</div>
        <div class="page with-sidebar"><div class="menu">{MENU}</div><div class="entry-content">{BODY}
        <div class="ad-slot">Buy boots</div></div><div class="sidebar">About the author of this blog</div></div>""",
    "bare": f"""<div>{MENU}</div><div>We use cookies on this site.</div><div>{BODY}</div>
        <div>{f'<div><p>A reader<p>{READER_COMMENT}</div>' * 30}</div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Buy boots<tr><td>All rights reserved.</table>",
    "one form": f'<form><div class="nav">{MENU}</div><div>{BODY}</div><div class="footer">Imprint</div></form>',
    "sections": f"<article><div>{BODY.replace('<h2', '</div><div><h2')}</div></article><div>Imprint</div>",
    "headline in a header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<form>Subscribe</form>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


def pages(spark, html_sources, ids=None):
    return documents(spark, html_sources, ids).withColumnRenamed("text", "html")


def test_block_features_include_neighbouring_blocks():
    blocks, rows = flatten(
        '<p>one <a href="x">two three</a> four<div><a href="y">five</div><li>six <b>se</b>ven'
    )
    assert blocks == [("one two three four", 4, 2), ("five", 1, 1), ("six seven", 2, 0)]
    middle_features = dict(zip(FEATURES, rows[1]))
    assert [
        middle_features[f"{prefix}words"] for prefix in ("previous_", "", "next_")
    ] == [4, 1, 2]
    assert [
        middle_features[f"{prefix}link_density"]
        for prefix in ("previous_", "", "next_")
    ] == [0.5, 1, 0]


def test_extracts_exact_text_from_most_held_out_pages(spark, tree):
    held_out_df = generate_example_pages(spark, range(1000, 1300)).withColumnRenamed(
        "text", "wanted"
    )
    assert (
        extract_main_text(held_out_df, tree).filter("text = wanted").count()
        >= 0.9 * 300
    )


def test_extracts_article_from_every_layout(spark, tree):
    extracted = [
        row["text"]
        for row in collect_sorted_rows(
            extract_main_text(pages(spark, PAGES.values()), tree)
        )
    ]
    assert dict(zip(PAGES, extracted)) == dict.fromkeys(PAGES, ARTICLE)


def test_extraction_handles_edge_cases(spark, tree):
    hidden = '<script>if (a < b) write("</p>")</script><style>p {}</style><!-- <p>note --><span hidden>x<b>y</b></span>'
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        ("no markup", "no markup"),
        (
            f"<p> Fish &amp;\n\tchips{hidden} &lt;b&gt;<br>&#233;&#x1F600; &amp;amp; ",
            "Fish & chips <b> é😀 &amp;",
        ),
        ("</div></p><![odd]><P>1 < 2<p title='a > b'>open <i>end", "1 < 2\nopen end"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    pages_df = pages(
        spark,
        [html for html, _ in cases] + [BODY] * 2,
        [*range(len(cases)), None, None],
    )
    rows = collect_sorted_rows(
        extract_main_text(with_conflicting_columns(pages_df, "text"), tree)
    )
    assert [row["text"] for row in rows] == [text for _, text in cases] + [ARTICLE] * 2
    assert conflicting_columns_preserved(rows)
    assert extract_main_text(pages_df.limit(0), tree).collect() == []


def test_tree_fitted_on_empty_input_extracts_no_text(spark):
    empty_tree = fit_block_tree(generate_example_pages(spark).limit(0))
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, [BODY]), empty_tree), "text"
    ) == [("",)]
