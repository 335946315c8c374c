"""Tests for main text extraction. Hand-written pages use synthetic text and reader comments."""

import re
from html import unescape

import numpy as np
import pytest

from tests.brute_force import read_table_rows
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.documents import generate_text
from tickloom.llm import queries
from tickloom.llm.decision_tree import Split, fit_tree
from tickloom.llm.html_blocks import extract_text_blocks
from tickloom.llm.html_examples import generate_example_pages
from tickloom.llm.main_text import extract_main_text, train_block_tree

A, B, C, OTHER = (
    " ".join(generate_text(n, size).split()) for n, size in enumerate((60, 35, 80, 30))
)
LINKS = "<ul>" + '<li><a href="/x">Some page</a>' * 4 + "</ul>"
PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
        f"<p>By someone</p></header><p>{A}<div class='ad-slot'>{OTHER}</div><p>Yes.<h2>More</h2>"
        f"<blockquote>{B}</blockquote><form><p>{OTHER}</p></form><footer>Tags</footer></article>"
        f"<section id=comments><article><p>{C}</p></article></section></main><aside>{C}</aside>",
        ["Title", A, "Yes.", "More", B],
    ),
    "class names": (
        f"<body class='has-sidebar'><div class=cookieBanner><p>{OTHER}</p></div>"
        f"<div id=menu>{LINKS}</div>"
        f"<div class='entry-content'><h1>Title</h1><p>{A}</p><ul><li>one<li>two</ul><p>{B} "
        f"<span class=sponsored>Buy</span></p></div><div class=comment-list><p>{C}</p></div>",
        ["Title", A, "one", "two", B],
    ),
    "no hints": (
        f"<div>{LINKS}</div><div><h1>Title</h1><p>{A}</p><p>Quite so.</p><p>{B}</p><p>{C}</p></div>"
        f"<div>{LINKS}<p>{OTHER}</p></div><div>All rights kept</div>",
        ["Title", A, "Quite so.", B, C],
    ),
    "layout names and unmarked replies": (
        f"<div class=content-sidebar-wrap><article><h2 id=social-ads>Title</h2><p>{A}<pre>x "
        f"<span class=comment># why</span></pre></article><div>{OTHER}</div></div>"
        f"<main><section><h2>Replies</h2><p>{B}</section></main>",
        ["Title", A, "x # why"],
    ),
    "flat": (
        f"<p>Welcome</p>{LINKS}<h1>Title</h1><div>{A}</div><div>Indeed.</div><div>{B}</div>{LINKS}"
        "<p>All rights kept</p>",
        ["Title", A, "Indeed.", B],
    ),
    "wrapped in a form": (
        f"<form><div>Sign in</div><article><p>{A}</article></form>",
        [A],
    ),
    "references and breaks": (
        "<article><p> a&amp;lt;b &#x1F600;&eacute;\n\t<b>c</b>d<br>e<br><br>f"
        "<script>'</p>'</script>g<!-- <p>no</p> -->"
        "<p hidden>no</p><p style='display: none'>no</p><![odd]></article>",
        ["a&lt;b 😀é cd e", "fg"],
    ),
    "bare text": (A, [A]),
    "only a menu": (f"<nav>{LINKS}</nav>", []),
    "very long": ("<article>" + f"<p><b>{B}<br>" * 5000, [B] * 5000),
    "empty": ("", []),
    "null": (None, []),
}
SCHEMA = "page_id long, url string, html string, text string, blocks string"


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree):
    rows = [(None, name, html, "extra", "extra") for name, (html, _) in PAGES.items()]
    return collect_rows(
        extract_main_text(spark.createDataFrame(rows * 2, SCHEMA), tree)
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    expected_text = "\n\n".join(PAGES[name][1])
    assert [(r["text"], r["n_chars"]) for r in extracted if r["url"] == name] == [
        (expected_text, len(expected_text))
    ] * 2


def test_block_classifier_generalizes_to_held_out_pages(spark, tree):
    pages_df = generate_example_pages(spark, seed=1).selectExpr(
        "0 AS page_id", "main_text AS url", "html"
    )
    pairs = [
        [set(text.split("\n\n")) for text in row]
        for row in collect_sorted_tuples(
            extract_main_text(pages_df, tree), "url", "text"
        )
    ]
    assert sum(len(a & b) for a, b in pairs) > 0.97 * sum(len(a | b) for a, b in pairs)


def test_extracts_articles_from_recorded_pages(spark, recorded_dir):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            unescape(re.sub("<.*?>", "", part))
            for part in re.split("</?p>|</?h1>", article_html)
        )
        return page["page_id"], "\n\n".join(
            " ".join(b.split()) for b in blocks if b.strip()
        )

    expected = sorted(map(extract_article, read_table_rows(recorded_dir, "pages")))
    assert (
        collect_sorted_tuples(
            queries.page_texts(spark, recorded_dir), "page_id", "text"
        )
        == expected
    )


def test_tree_learns_from_training_labels(spark):
    page = f"<div><p>{A}</p></div><nav>{LINKS}</nav>"
    training_df = spark.createDataFrame(
        [(page, "Some page")] * 20 + [(None, None)], "html string, main_text string"
    )
    pages_df = spark.createDataFrame([(1, None, page, None, None)], SCHEMA)
    assert extract_main_text(
        pages_df, train_block_tree(training_df)
    ).first().text == "\n\n".join(["Some page"] * 4)
    assert train_block_tree(training_df.limit(0)) is True
    assert extract_main_text(pages_df.limit(0), True).isEmpty()


def test_fit_tree_recovers_split_thresholds():
    x, y = np.divmod(np.arange(400), 20)
    assert fit_tree({"x": x, "y": y}, (x > 11) & (y < 15)) == Split(
        "x", 11.5, False, Split("y", 14.5, True, False)
    )


def test_blocks_have_word_counts_and_link_densities():
    blocks = extract_text_blocks(
        '<div>ab <a href="/">c d</a></div>'
        + "<div><i>" * 20_000
        + "</u>" * 20_000
        + "x"
    )
    assert [block[:3] for block in blocks] == [("ab c d", 3, 0.5), ("x", 1, 0)]
