"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last preserve the columns of `docs`, regardless of their names, and every stage returns empty output
for empty input. Texts are never truncated, and a null `doc_id` is treated as a valid ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tickloom.llm.corpus import anti_join_docs
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.mixing import assign_cyclic_weights, mix_sources
from tickloom.llm.personal_data import mask_personal_data
from tickloom.llm.quality import score_quality
from tickloom.llm.queries import SOURCE_WEIGHTS
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.sources.tables import load_table
from tickloom.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts. Duplicate rows are kept or dropped together."""
    rejected_df = score_quality(docs).filter(~col("kept")).select("doc_id", "text_hash")
    return anti_join_docs(docs, materialize(rejected_df, "rejected"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ID. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows containing a benchmark item, including duplicates. Keep null and empty texts."""
    contaminated_df = find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return anti_join_docs(
        docs,
        materialize(contaminated_df.select("doc_id", "text_hash").distinct(), "leaks"),
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute `n_chars` without dropping rows. Null texts remain null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into sharded text blocks, skipping texts with no words. Null is a valid source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).blocks()


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_masking", hide_personal_data),
    ("source_mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs
