"""Predefined queries over a directory of `documents`, `labels`, `benchmark` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, to_json

from tickloom.llm import personal_data, secret_scan
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.html_examples import generate_example_pages
from tickloom.llm.language_id import identify_languages, train_language_model
from tickloom.llm.main_text import extract_main_text, train_block_tree
from tickloom.llm.mixing import assign_cyclic_weights, mix_sources
from tickloom.llm.quality import score_quality
from tickloom.llm.secret_samples import generate_labelled_samples
from tickloom.llm.simhash import find_near_duplicate_groups
from tickloom.llm.spans import span_report
from tickloom.llm.token_counts import count_tokens, split_sections
from tickloom.llm.toxicity import score_toxicity
from tickloom.llm.vocabularies import Vocabulary
from tickloom.sources.tables import load_table

SOURCE_WEIGHTS = (3, 1, 2)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line of each document. The line counts sum to the document's total."""
    docs = load_table(spark, data_dir, "documents")
    return count_tokens(docs, split_sections(), Vocabulary.read()).drop("section")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, with one row per document and item."""
    docs, items = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")


BENCHMARK_LEAKS_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION BY NAME SELECT item_id, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT doc_id, item_id, unnest(list_transform(
        range(1, len(words) - 3), lambda n: array_to_string(words[n:n + 4], ' '))) AS shingle
    FROM worded
),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM shingles WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) / item_shingles AS containment,
       count(*) AS shared_shingles, item_shingles
FROM shingles JOIN items USING (shingle) WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix 1.5 times the corpus size."""
    docs = load_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and kind of personal data in each document."""
    detections = personal_data.find_personal_data(
        load_table(spark, data_dir, "documents")
    )
    return span_report(detections, personal_data.BASE_KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    tree = train_block_tree(generate_example_pages(spark))
    return extract_main_text(load_table(spark, data_dir, "pages"), tree)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of credentials and key-like random strings in each document."""
    docs = load_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(generate_labelled_samples(docs))
    return span_report(secret_scan.find_secrets(docs, model), secret_scan.BASE_KINDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts, filter result and probability of being good."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = score_quality(load_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and evidence, excluding the 20% marked `held_out` from training."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    return score_toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
        array_join("top_terms", " ").alias("top_terms"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
