"""Helpers for selecting, sampling and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from tickloom.operators.joins import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
LOOKUP_BYTES = 16 * 2**20
_DRAW_BITS = 53


def or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def tokenize_terms(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(or_empty(text)), lit(TERM_PATTERN), 0)


def select_keyed_texts(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select the row key (`doc_id`, `text_hash`), followed by `cols` and a non-null `text`."""
    text = or_empty()
    return docs.select(
        "doc_id", xxhash64(text).alias("text_hash"), *cols, text.alias("text")
    )


def lookup(df: DataFrame) -> DataFrame:
    """Mark a materialised DataFrame for a broadcast join if its size is at most `LOOKUP_BYTES`."""
    return broadcast_if_small(df, LOOKUP_BYTES)


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop the `docs` rows that match `doc_keys` on `doc_id` and `text_hash`; keep all columns."""
    return _join_on_doc_keys(docs, doc_keys, "left_anti")


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep the `docs` rows that match `doc_keys` on `doc_id` and `text_hash`, with all columns."""
    return _join_on_doc_keys(docs, doc_keys, "left_semi")


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*seeds), 64 - _DRAW_BITS) / float(2**_DRAW_BITS)


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows for model fitting, selected by the hash of `key`."""
    uniform = deterministic_uniform(key)
    # Pre-filter so that the final sort receives only about twice the limit across all tasks.
    candidates = df.filter(uniform * df.count() < 2 * limit + 64)
    return candidates.orderBy(uniform, xxhash64(*df.columns)).limit(limit)


def _join_on_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = lookup(doc_keys.select("doc_id", "text_hash").toDF("named_id", "named_hash"))
    hash_matches = xxhash64(or_empty(docs["text"])) == keys["named_hash"]
    return docs.join(
        keys, docs["doc_id"].eqNullSafe(keys["named_id"]) & hash_matches, how
    )
