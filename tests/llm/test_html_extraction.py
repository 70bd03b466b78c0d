"""Tests for HTML block splitting, the decision tree, and main text extraction on synthetic pages."""

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.decision_tree import DecisionTree
from railreach.llm.html_blocks import FEATURE_NAMES, split_page
from railreach.llm.html_extraction import (
    MainTextExtractor,
    generate_example_blocks,
    label_blocks,
)
from railreach.llm.page_examples import generate_example_pages
from railreach.llm.queries import page_texts
from railreach.llm.sql import ARTICLE_TEXTS
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_sql, rows

TITLE = "The ferry returns"
FIRST_PARAGRAPH = (
    "The ferry left the quay at dawn, and the gulls followed it far out into the bay. "
    * 3
)
SECOND_PARAGRAPH = (
    "By noon the wind had dropped, so the crew served soup on the upper deck. " * 2
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>It was <a href=/x>late</a> again.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = " ".join(
    f"{TITLE} {FIRST_PARAGRAPH} It was late again. {SECOND_PARAGRAPH}".split()
)
LINKS_HTML = "<ul>" + "<li><a href=/a>Harbour news</a>" * 5 + "</ul>"
READER_COMMENT = (
    "I took that ferry as a child and I remember the soup very well indeed. " * 9
)

LAYOUTS = {
    "elements": f"""<header><h1>Gazette</h1><nav>{LINKS_HTML}</nav></header>
        <div role=dialog>We use cookies to improve this site for you.</div>
        <main><article>{ARTICLE_HTML}<footer>Filed under ships</footer></article>
        <section id=comments><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form>Mail <button>Join</button></form>
        <footer>2026</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="page with-sidebar">
        <div id=mainMenu>{LINKS_HTML}</div><div class="post tag-social">{ARTICLE_HTML}
        <div class="ad-slot">Buy boats now</div><p hidden>Secret</div>
        <div class=comment-list><div class=comment-content>{READER_COMMENT}</div></div></div>""",
    "one form": f"<form><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "unclosed header": f"<header>{LINKS_HTML}<main>{ARTICLE_HTML}</main>",
    "no marks": "".join(
        f"<div>{part}</div>"
        for part in (LINKS_HTML, ARTICLE_HTML, LINKS_HTML, "Rights kept")
    ),
    "title above": f"<main>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article></main>{LINKS_HTML}",
    "unnamed remarks": f"""<div id=content><div>{ARTICLE_HTML}</div>
        <div><p>A reader</p><p>{READER_COMMENT[:200]}</p></div></div><div>{READER_COMMENT[:150]}</div>""",
    "no containers": f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<p>All rights kept</p>",
    "unclosed cells": f"""<table><tr><th class=menu>{LINKS_HTML}<td class=ad>{READER_COMMENT}<tr><td>{ARTICLE_HTML}
        <tr><td class=footer>Imprint</table>""",
    "unquoted path": f"<article>{ARTICLE_HTML}<form action=/find/>{READER_COMMENT}</form></article>",
    "icon in a notice": f"""<article>{ARTICLE_HTML}<p class=notice><svg></svg>{READER_COMMENT}
        <p><video>Your browser cannot play this film of the ferry.</video></article>""",
}


def pages(spark, records):
    columns = {"page_id": pa.int64(), "html": pa.string(), "main_text": pa.string()}
    return with_conflicting_columns(
        table(spark, records, **columns, url=pa.string(), text=pa.string())
    )


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.fit(generate_example_blocks(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>un<b>broken</b>\n\t word<br>s</p>next<hr>last",
            ["unbroken word s", "next", "last"],
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy", ["<p> &amp; é😀 ©"]),
        (
            '<title>t</title><SCRIPT>a="</p>";b</script ><style>p{}</style>shown',
            ["shown"],
        ),
        ("a<!-- <p>b</p> -->c<!DOCTYPE x><?php y ?>", ["ac"]),
        ("<p title='a>b' class=\"c>\">1 < 2 > 0</p></div></p>", ["1 < 2 > 0"]),
        ("kept<script>never closed", ["kept"]),
        ("kept<!-- never closed <p>x", ["kept"]),
        ("kept<a href='", ["kept"]),
        ('<script src=/js/>code</script>a<script src="x"/>b<style/>c', ["abc"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</ul>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(11),
)
def test_splits_html_into_plain_text_blocks(html, texts):
    assert split_page(html)[0] == texts


def test_block_features_include_neighbour_word_count_and_link_density():
    _, features = split_page(
        "<li><a href=x>one</li><p>two <a href=y>big</a> cities<p><a id=z>x y"
    )
    assert [row[:6] for row in features] == [
        (1, 1, 0, 0, 3, 0.25),
        (3, 0.25, 1, 1, 2, 0),
        (2, 0, 3, 0.25, 0, 0),
    ]


def test_decision_tree_learns_rule_and_prunes_noise():
    features = np.random.default_rng(1).integers(0, 10, (2000, 3)).astype(float)
    true_labels = (features[:, 0] > 3) & (features[:, 2] <= 6)
    tree = DecisionTree.grow(
        features, true_labels ^ (np.arange(2000) % 50 == 0), depth=8, leaf_cost=2
    )
    assert (tree.predict(features) == true_labels).all()
    assert [rule for rule in tree.rules("abc") if "True" in rule] == [
        "a > 3.5 and c <= 6.5: True"
    ]


def test_extracts_only_article_text_from_unseen_layouts(spark, extractor):
    extracted_rows = rows(extractor.extract(pages(spark, enumerate(LAYOUTS.values()))))
    assert dict(zip(LAYOUTS, (row[2] for row in extracted_rows))) == dict.fromkeys(
        LAYOUTS, EXPECTED_TEXT
    )


def test_classifies_held_out_blocks_using_neighbour_features(spark, extractor):
    held_out = label_blocks(
        pages(spark, generate_example_pages(200, seed=9))
    ).toPandas()
    predicted = extractor.tree.predict(held_out[list(FEATURE_NAMES)].to_numpy())
    assert (predicted == held_out["is_main"]).mean() >= 0.95
    assert all(
        prefix in " ".join(extractor.rules()) for prefix in ("previous_", "next_")
    )


def test_handles_edge_case_pages(spark, extractor):
    long_html = (
        f"<nav>{LINKS_HTML}</nav><article>{'<p>😀 long story</p>' * 100_000}</article>"
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS_HTML}</nav>"),
        (4, long_html),
        *[(None, ARTICLE_HTML)] * 2,
    ]
    assert rows(extractor.extract(pages(spark, edge_cases))) == [
        *((page_id, None, "", 0) for page_id in (1, 2, 3)),
        (4, None, " ".join(["😀 long story"] * 100_000), 1_299_999),
        *[(None, None, EXPECTED_TEXT, len(EXPECTED_TEXT))] * 2,
    ]
    assert (
        rows(extractor.extract(pages(spark, [(1, FIRST_PARAGRAPH)])))[0][2]
        == FIRST_PARAGRAPH.strip()
    )
    assert rows(extractor.extract(pages(spark, []))) == []


def test_keeps_all_blocks_when_trained_without_labels(spark):
    unlabelled_df = pages(spark, [(1, "<nav>menu</nav>text", None)])
    extracted_df = MainTextExtractor.fit(label_blocks(unlabelled_df)).extract(
        unlabelled_df
    )
    assert rows(extracted_df) == [(1, None, "menu text", 9)]


def test_sample_page_text_matches_article_element(spark, sample):
    assert_matches_sql(page_texts(spark, sample), ARTICLE_TEXTS, sample)
