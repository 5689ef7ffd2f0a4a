"""Tests for HTML main text extraction. All pages are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from groundswell.llm.decision_tree import Split
from groundswell.llm.html_blocks import text_blocks
from groundswell.llm.html_extraction import extract_main_text, train_block_tree
from groundswell.llm.labelled_pages import generate_labelled_pages
from tests.llm.corpora import collect_by_id, generate_text

FIRST, SECOND, REMARK = (generate_text(Random(seed), 45) for seed in range(3))
ARTICLE_HTML = f"<h1>A day out</h1><p>{FIRST}</p><h2>Later</h2><p>{SECOND}</p>"
MAIN_TEXT = f"A day out\n{FIRST}\nLater\n{SECOND}"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{REMARK * 4}</article></section></main><footer>{REMARK}',
    f'<div class="cookieBanner">{REMARK}</div><div class="entry-content">{ARTICLE_HTML}</div>'
    f"<div id=sidebar><p>{REMARK}</div>",
    f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>© 2020 Example. All rights kept.</div>",
    f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    f'<form><div class="has-sidebar"><article>{ARTICLE_HTML}</article>'
    f"<aside>{REMARK}</aside></div></form>",
    f"<article><header><h1>A day out</h1><p>By someone</header><p>{FIRST}<p class=ad>Buy now"
    f"<h2>Later</h2><form>Your address<input></form><p hidden>Unseen<p>{SECOND}</article>",
    f"<ul>{LINKS}</ul>{ARTICLE_HTML}<ul>{LINKS}</ul>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def extract_page_texts(spark, tree, pages):
    rows = [(page_id, None, html) for page_id, html in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    result = collect_by_id(extract_main_text(pages_df, tree), "page_id")
    return [result[page_id]["text"] for page_id in range(len(pages))]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt; &#233;&#x1F600;&copy\n\t b&nbsp;</p>", ["a &lt; é😀© b"]),
        ('<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>no -->yes', ["yes"]),
        (
            "<p>un<b>brok</b>en<br>line<p><b>next</div></i>last",
            ["unbroken line", "next", "last"],
        ),
        ("<p title='a > b'>1 < 2 <3</p><![if x]><?pi?>", ["1 < 2 <3"]),
        (
            "<svg/>seen<select><option>no</select> too<p style='display: none'>no",
            ["seen too"],
        ),
        ("kept<a href='cut", ["kept"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="huge number"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"], id="deep nesting"
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [block["text"] for block in text_blocks(html)] == blocks


def test_extracts_same_article_from_every_layout(spark, tree):
    assert extract_page_texts(spark, tree, LAYOUTS) == [MAIN_TEXT] * len(LAYOUTS)


def test_pages_without_content_yield_empty_text(spark, tree):
    pages = [None, "", "<html></html>", f"<nav>{LINKS}</nav><footer>{REMARK}</footer>"]
    assert extract_page_texts(spark, tree, pages) == [""] * len(pages)


def test_keeps_article_blocks_and_drops_ads_of_any_length(spark, tree):
    rng = Random(3)
    lines = [generate_text(rng, rng.choice([1, 2, 5, 30, 500])) for _ in range(400)]
    tags = rng.choices(["<p>", "<p>", "<p class=ad>"], k=len(lines))
    page = "<article>" + "".join(tag + line for tag, line in zip(tags, lines))
    content_lines = (line for tag, line in zip(tags, lines) if tag == "<p>")
    assert extract_page_texts(spark, tree, [page]) == ["\n".join(content_lines)]


def test_precision_and_recall_on_held_out_pages(spark, tree):
    pages = generate_labelled_pages(spark, pages=120, seed=1).collect()
    n_actual = n_expected = n_correct = 0
    for page, text in zip(
        pages, extract_page_texts(spark, tree, [page.html for page in pages])
    ):
        actual = set(text.split())
        expected = set(page.main_text.split())
        n_actual = n_actual + len(actual)
        n_expected = n_expected + len(expected)
        n_correct = n_correct + len(actual & expected)
    assert n_correct / n_actual > 0.97 and n_correct / n_expected > 0.97


def test_tree_uses_word_and_link_features_of_adjacent_blocks(tree):
    def get_split_features(node):
        if not isinstance(node, Split):
            return set()
        return (
            {node.feature}
            | get_split_features(node.up_to)
            | get_split_features(node.above)
        )

    assert {
        "words",
        "link_density",
        "previous_link_density",
        "next_words",
    } <= get_split_features(tree)


def test_null_labels_or_empty_training_set_yield_constant_tree(spark):
    pages_df = generate_labelled_pages(spark, pages=8)
    assert (
        train_block_tree(pages_df.withColumn("main_text", F.lit(None).cast("string")))
        is False
    )
    assert train_block_tree(pages_df.limit(0)) is True
