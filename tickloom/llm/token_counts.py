"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives wrong counts, because tokens can span section boundaries. Instead,
each token's character span is joined to the sections it overlaps, and an `OverlapPolicy` allocates
the tokens that overlap several. Section counts therefore always sum to the document's true count.
"""

from collections.abc import Sequence
from dataclasses import replace
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.llm.arrays import bind, running
from tickloom.llm.batches import expand_ranges, map_texts
from tickloom.llm.corpus import or_empty
from tickloom.llm.vocabularies import Vocabulary

_SECTIONS_SCHEMA = "array<struct<start: int, end: int, section: string>>"


class OverlapPolicy(Enum):
    """How to allocate a token that overlaps multiple sections."""

    FIRST = "the first of them"
    LAST = "the last of them"
    LARGEST = "the one with most of its characters, and of those the first"
    SHARED = "each, in proportion to its characters"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    policy: OverlapPolicy = OverlapPolicy.LARGEST,
    text: Column | str = "text",
) -> DataFrame:
    """Count tokens per section, returning one row for each section of each document.

    `docs` must have `doc_id` and any columns referenced by `sections` and `text`. `sections` is an
    array of structs with `section` (a name), `start` and `end`, in code points. Sections are sorted
    by start, and where two overlap, the shared range is assigned to the earlier one.

    Returns `doc_id`, `section_no`, `section`, `start`, `end`, `n_tokens` (fractional only with
    `SHARED`), `n_crossing` (tokens that also overlap another section) and `doc_tokens`. A final row
    with a null section is added for tokens outside all sections, or if the document has no sections.
    Null and empty texts have no tokens. Duplicate rows and null ids are counted like any other.
    """
    # A fresh copy has not loaded its tokenizer yet, so it holds only bytes.
    unloaded_vocabulary = replace(vocabulary)

    def count_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> dict[str, Sequence]:
        totals, shares, crossings = [], [], []
        for doc_text, *bounds in zip(
            texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        ):
            tokens = unloaded_vocabulary.spans(doc_text)
            token_counts, crossing_counts = allocate_tokens(
                tokens, *np.array(bounds, np.int64), policy
            )
            totals.append(len(tokens))
            shares.append(token_counts)
            crossings.append(crossing_counts)
        return {"doc_tokens": totals, "shares": shares, "crossings": crossings}

    fields = ("start", "end", "section")
    projected = transform(
        sections, lambda part: struct(*(part[name] for name in fields))
    )
    normalised = coalesce(
        projected.cast(_SECTIONS_SCHEMA), array().cast(_SECTIONS_SCHEMA)
    )
    ordered = sort_array(
        F.filter(normalised, lambda part: part["start"] <= part["end"])
    )
    rows = docs.select("doc_id", or_empty(text).alias("text"), ordered.alias("parts"))
    counts = map_texts(
        rows.select("*", "parts.start", "parts.end"),
        count_batch,
        "doc_tokens long, shares array<double>, crossings array<long>",
        "start",
        "end",
    )
    count_type = "double" if policy is OverlapPolicy.SHARED else "long"
    exploded = posexplode(arrays_zip("parts", "shares", "crossings")).alias(
        "section_no", "row"
    )
    return (
        counts.select("doc_id", "doc_tokens", exploded)
        .filter("row.parts IS NOT NULL OR row.shares > 0 OR section_no = 0")
        .select(
            "doc_id",
            "section_no",
            *(f"row.parts.{name}" for name in ("section", "start", "end")),
            col("row.shares").cast(count_type).alias("n_tokens"),
            col("row.crossings").alias("n_crossing"),
            "doc_tokens",
        )
    )


def split_sections(
    text: Column | str = "text", separator: str = "\n", name: str = "line"
) -> Column:
    """Split the whole text on a literal `separator`; each section includes its trailing separator."""

    def build_sections(parts: Column) -> Column:
        def section_length(part: Column, i: Column) -> Column:
            return F.length(part) + when(i < size(parts) - 1, len(separator)).otherwise(
                0
            )

        return zip_with(
            transform(parts, section_length),
            running(transform(parts, section_length)),
            lambda length, end: _section_struct(name, end - length, end),
        )

    return bind(split(or_empty(text), rf"\Q{separator}\E"), build_sections)


def concat_fields(
    names: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per column. Sections exclude the separators."""
    start, sections = lit(0), []
    for name in names:
        end = start + F.length(or_empty(name))
        sections.append(_section_struct(name, start, end))
        start = end + len(separator)
    return concat_ws(separator, *map(or_empty, names)), array(*sections)


def allocate_tokens(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, policy: OverlapPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and the number of crossing tokens it overlaps.

    Both arrays have an extra last entry for tokens outside all sections. Sections are sorted, so
    two binary searches find the range of sections for each token.
    """
    ends = np.maximum.accumulate(ends)
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    token_starts, token_ends = tokens.T
    first = np.searchsorted(ends, token_starts, "right")
    stop = np.searchsorted(starts, token_ends)
    token_idx, section_idx = expand_ranges(first, np.maximum(first, stop))
    overlap_end = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap = overlap_end - np.maximum(token_starts[token_idx], starts[section_idx])
    token_idx, section_idx, overlap = (
        values[overlap > 0] for values in (token_idx, section_idx, overlap)
    )

    sections_per_token = np.bincount(token_idx, minlength=len(tokens))
    is_crossing = sections_per_token[token_idx] > 1
    shares = np.ones(len(token_idx))
    shares[is_crossing] = _shares(
        token_idx[is_crossing], section_idx[is_crossing], overlap[is_crossing], policy
    )
    counts = np.bincount(section_idx, shares, len(starts) + 1).astype(float)
    counts[-1] = np.count_nonzero(sections_per_token == 0)
    return counts, np.bincount(section_idx[is_crossing], minlength=len(starts) + 1)


def _shares(
    token_idx: np.ndarray,
    section_idx: np.ndarray,
    overlap: np.ndarray,
    policy: OverlapPolicy,
) -> np.ndarray:
    if policy is OverlapPolicy.SHARED:
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    sort_keys = {
        OverlapPolicy.FIRST: section_idx,
        OverlapPolicy.LAST: -section_idx,
        OverlapPolicy.LARGEST: -overlap,
    }
    order = np.lexsort((section_idx, sort_keys[policy], token_idx))
    shares = np.zeros(len(token_idx))
    shares[order] = np.diff(token_idx[order], prepend=-1) > 0
    return shares


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("section"), start.alias("start"), end.alias("end"))
