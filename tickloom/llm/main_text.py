"""Extract the main text from web pages by removing boilerplate blocks.

Each page is parsed into a flat sequence of text blocks. A decision tree classifies each block using
the word count and link density of the block and its neighbours (Kohlschütter et al., 2010).
It also uses markup hints, without which a long reader comment looks like an article and a short
paragraph like a menu. Only HTML parsing runs in Python; feature extraction, prediction and text
concatenation are Spark expressions and need no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    get,
    length,
    lit,
    posexplode,
    split,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.arrays import bind
from tickloom.llm.batches import map_texts
from tickloom.llm.corpus import or_empty
from tickloom.llm.decision_tree import Tree, predict_tree, fit_tree
from tickloom.llm.html_blocks import BLOCKS_TYPE, extract_text_blocks

BLOCK_SEPARATOR = "\n\n"


def train_block_tree(labelled_pages: DataFrame, max_blocks: int = 50_000) -> Tree:
    """Train the block classifier on `html` and its known `main_text`, skipping nulls in either.

    Uses a hash-based sample of at most `max_blocks` blocks. If there are no training blocks, the
    resulting tree keeps every block.
    """

    def build_examples(content_level: Column) -> Column:
        def build_example(block: Column, index: Column) -> Column:
            is_main = array_contains(split("main_text", BLOCK_SEPARATOR), block["text"])
            feature_cols = (
                value.alias(name)
                for name, value in _build_block_features(index, content_level).items()
            )
            return struct(is_main.alias("is_main"), *feature_cols)

        return transform("blocks", build_example)

    pages = _with_blocks(
        labelled_pages.dropna(subset=["html", "main_text"]), "main_text"
    )
    blocks = pages.select(
        "main_text", posexplode(bind(_content_level(), build_examples))
    )
    sample_key = xxhash64("main_text", "pos").alias("draw")
    shuffled = blocks.select(sample_key, "col").orderBy("draw", "col")
    table = shuffled.limit(max_blocks).select("col.*").toArrow()
    features = {name: table[name].to_numpy() for name in table.column_names}
    labels = features.pop("is_main")
    return fit_tree(
        features, labels, strata=("in_furniture", "outside_content", "in_content")
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` per row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and content blocks
    are joined with blank lines in page order. One `<br>` becomes a space and two end a block. Null
    or empty HTML produces empty text. Null ids, null URLs and duplicate rows are preserved.
    """

    def select_main_texts(content_level: Column) -> Column:
        return F.filter(
            "blocks",
            lambda _, i: predict_tree(tree, _build_block_features(i, content_level)),
        )["text"]

    text = array_join(bind(_content_level(), select_main_texts), BLOCK_SEPARATOR)
    extracted = _with_blocks(pages, "page_id", "url").select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _with_blocks(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    def parse(html_batch: pa.Array) -> dict[str, list]:
        return {
            "blocks": [extract_text_blocks(html) for html in html_batch.to_pylist()]
        }

    inputs = pages.select(*passthrough_cols, or_empty("html").alias("text"))
    return map_texts(inputs, parse, f"blocks {BLOCKS_TYPE}")


def _content_level() -> Column:
    """Return the `in_content` level of the content container with the most words, or 0 if none."""
    content_blocks = F.filter(
        "blocks", lambda b: (b["in_content"] > 0) & (b["in_furniture"] == 0)
    )
    candidates = transform(
        content_blocks,
        lambda b: struct(b["sibling_share"], b["in_content"].alias("it")),
    )
    return coalesce(array_max(candidates)["it"], lit(0))


def _build_block_features(index: Column, content_level: Column) -> dict[str, Column]:
    """Build features from a block and its neighbours, using zero for missing neighbours."""

    def get_feature(name: str, offset: int = 0) -> Column:
        return coalesce(get("blocks", index + offset)[name], lit(0))

    block_fields = (
        "in_furniture",
        "in_content",
        "heading",
        "sibling_share",
        "words",
        "link_density",
    )
    return {
        **{name: get_feature(name) for name in block_fields},
        "sibling_links": get_feature("sibling_links"),
        "outside_content": (get_feature("in_content") < content_level).cast("int"),
        "previous_words": get_feature("words", -1),
        "previous_link_density": get_feature("link_density", -1),
        "next_words": get_feature("words", 1),
        "next_link_density": get_feature("link_density", 1),
    }
