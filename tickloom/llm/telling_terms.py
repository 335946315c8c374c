"""Select discriminative terms for a label, and count them in documents.

With the full vocabulary, a text's nearest neighbours share its topic rather than its tone. Vectors
are therefore limited to terms significantly associated with the label, as is standard for
nearest-neighbour text classification (Yang and Pedersen, 1997). Rates are compared per word rather
than per document (Dunning, 1993), since a long document contains many rare terms by chance. A term
is a lower-case sequence of letters and digits.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    get,
    length,
    lit,
    log,
    sort_array,
    when,
)

from tickloom.llm.arrays import bind
from tickloom.llm.batches import map_texts
from tickloom.llm.corpus import tokenize_terms
from tickloom.workspace import materialize

NUM_FOLDS = 4
MAX_TERM_CHARS = 64
# Occurrences of a term beyond this limit in a single document are ignored during term selection.
MAX_TERM_FREQUENCY = 3
# Critical value of the G statistic, exceeded by chance for about 1 in 1,000 terms.
MIN_SIGNIFICANCE = 10.8
MIN_LIFT = 8.0


def select_terms(examples: DataFrame, max_terms: int) -> tuple[list[str], np.ndarray]:
    """Select up to `max_terms` terms most associated with label 1.

    `examples` must have `fold`, `label` and `text`. Returns the terms and a boolean mask with a
    column per term. Row `f` marks the terms selected with fold `f` held out, and the last row marks
    those selected using all examples.
    """
    with_cells = examples.select((2 * col("fold") + col("label")).alias("cell"), "text")
    occurrences = with_cells.select(
        "cell", explode(_cap_term_frequency(tokenize_terms("text"))).alias("term")
    )
    count_cols = [f"in_{cell}" for cell in range(2 * NUM_FOLDS)]
    count_exprs = (
        count_if(col("cell") == cell).alias(name)
        for cell, name in enumerate(count_cols)
    )
    by_term = occurrences.filter(length("term") <= MAX_TERM_CHARS).groupBy("term")
    counts = materialize(by_term.agg(*count_exprs), "term-uses")
    totals = counts.agg(*(coalesce(F.sum(name), lit(0)) for name in count_cols)).first()

    def score_fold(held_out_fold: int) -> Column:
        cells_by_label = [
            [2 * fold + label for fold in range(NUM_FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        ]
        observed = (
            sum(col(count_cols[cell]) for cell in cells) for cells in cells_by_label
        )
        return _g_statistic(
            *observed,
            *(sum(totals[cell] for cell in cells) for cells in cells_by_label),
        )

    scored = counts.select(
        "term", array(*map(score_fold, range(NUM_FOLDS + 1))).alias("scores")
    )
    max_score = array_max("scores")
    significant = scored.filter(max_score >= MIN_SIGNIFICANCE)
    top_terms = significant.orderBy(max_score.desc(), "term").limit(max_terms).collect()
    scores = np.array([row.scores for row in top_terms]).reshape(-1, NUM_FOLDS + 1)
    return [row.term for row in top_terms], scores.T >= MIN_SIGNIFICANCE


def count_terms(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace `text` with `n_words`, `terms` (ascending vocabulary indices) and their `counts`."""
    vocab_array = pa.array(vocabulary, pa.string())
    n_terms = max(len(vocabulary), 1)

    def count_batch(texts: pa.Array) -> dict[str, pa.Array]:
        words = pc.split_pattern(texts, " ")
        term_ids = pc.index_in(words.flatten(), vocab_array).fill_null(-1).to_numpy()
        doc_term_keys = (pc.list_parent_indices(words).to_numpy() * n_terms + term_ids)[
            term_ids >= 0
        ]
        unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
        offsets = np.searchsorted(
            unique_keys // n_terms, np.arange(len(texts) + 1)
        ).astype(np.int32)
        return {
            "n_words": words.value_lengths(),
            "terms": pa.ListArray.from_arrays(offsets, unique_keys % n_terms),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }

    normalised = docs.withColumn("text", array_join(tokenize_terms("text"), " "))
    return map_texts(
        normalised, count_batch, "n_words int, terms array<long>, counts array<long>"
    )


def _cap_term_frequency(terms: Column) -> Column:
    """Sort `terms` and keep at most `MAX_TERM_FREQUENCY` occurrences of each."""

    def drop_excess(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda t, i: ~t.eqNullSafe(get(ordered, i - MAX_TERM_FREQUENCY))
        )

    return bind(sort_array(terms), drop_excess)


def _g_statistic(
    neg_count: Column, pos_count: Column, neg_total: int, pos_total: int
) -> Column:
    """Return a term's G statistic if it is at least `MIN_LIFT` times as common in label 1, else 0."""
    if not neg_total or not pos_total:
        return lit(0.0)

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            coalesce(n * log(n / trials), lit(0.0)) for n in (hits, trials - hits)
        )

    alternative_ll = log_likelihood(neg_count, neg_total) + log_likelihood(
        pos_count, pos_total
    )
    null_ll = log_likelihood(neg_count + pos_count, neg_total + pos_total)
    meets_min_lift = pos_count / pos_total >= MIN_LIFT * neg_count / neg_total
    return when(meets_min_lift, 2 * (alternative_ll - null_ll)).otherwise(0.0)
