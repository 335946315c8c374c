"""Identify languages with a byte-level bidirectional GRU.

The network classifies every byte, and a document's probabilities are the mean over all its bytes.
Texts are split into consecutive windows of the length used in training. This bounds memory use and
allows about a thousand windows, from one long text or many short ones, to run as a single batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    when,
    xxhash64,
)

from tickloom.llm.batches import expand_ranges, map_texts, compute_start_offsets
from tickloom.llm.byte_gru import PAD, Network
from tickloom.llm.corpus import lookup, or_empty, deterministic_uniform
from tickloom.workspace import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 48
WINDOWS_PER_PASS = 1024
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. One excerpt is sampled from each of up to `max_examples` documents."""

    max_examples: int = 8192
    excerpt_chars: int = 512
    width: int = 12
    steps: int = 300
    batch_windows: int = 96
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, sorted by code point."""

    languages: Sequence[str]
    network: Network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one row of probabilities per text, averaged over its bytes (zeros if empty)."""
        data, offsets, sizes = _concatenate_texts(texts)
        text_idx, window_idx = expand_ranges(
            np.zeros_like(sizes), -(-sizes // WINDOW_BYTES)
        )
        starts = offsets[text_idx] + window_idx * WINDOW_BYTES
        stops = (offsets + sizes)[text_idx]
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + WINDOWS_PER_PASS)
            windows = _extract_windows(data, starts[batch], stops[batch])
            byte_probs = self.network.label(windows) * (windows != PAD)[:, None]
            np.add.at(
                totals, text_idx[batch], byte_probs.sum(axis=0, dtype=np.float64).T
            )
        return np.minimum(totals / np.maximum(sizes, 1)[:, None], 1)


def train_language_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on `examples` (`doc_id`, `text`, `lang`), skipping rows with no language or no letters.

    Every language gets the same sampling quota so that rare languages are represented. If there
    are no usable examples, the model only predicts `und`.
    """
    sample = _sample_excerpts(examples, config)
    languages = sorted({lang for lang, _ in sample}) or [UNDETERMINED]
    rng = np.random.default_rng(config.seed)
    network = Network.random(len(languages), config.width, rng)
    if len(languages) > 1:
        lang_to_index = {lang: i for i, lang in enumerate(languages)}
        labels = np.array([lang_to_index[lang] for lang, _ in sample])
        batches = _generate_batches(
            [text.encode() for _, text in sample], labels, config, rng
        )
        network = network.trained(batches, config.steps)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability `score` and a `probabilities` map per row.

    Predictions depend only on `text`. Null texts and texts without letters get `und` with a score
    of zero. Ties resolve to the first language. Duplicate rows and null ids are preserved.
    """

    def predict(texts: pa.Array) -> dict[str, list]:
        return {
            "pooled": list(
                model.probabilities(texts.cast(pa.large_binary()).to_pylist())
            )
        }

    has_languages = lit(list(model.languages) != [UNDETERMINED])
    inputs = docs.select(
        "doc_id",
        or_empty().alias("text"),
        (or_empty().rlike(_LETTER_PATTERN) & has_languages).alias("told"),
    )
    languages = lit(list(model.languages))
    max_prob = array_max("pooled")
    predicted_lang = get(languages, array_position("pooled", max_prob).cast("int") - 1)
    return map_texts(inputs, predict, "pooled array<double>").select(
        "doc_id",
        when(col("told"), predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("told"), max_prob).otherwise(0.0).alias("score"),
        when(col("told"), map_from_arrays(languages, "pooled")).alias("probabilities"),
    )


def _sample_excerpts(
    examples: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    labelled = examples.select("doc_id", "lang", "text").filter(col("lang").isNotNull())
    counts = materialize(labelled.groupBy("lang").count(), "language-counts")
    quota_per_lang = config.max_examples / max(counts.count(), 1)
    sample_key = deterministic_uniform("doc_id") * col("count")
    n_start_positions = greatest(length("text") - config.excerpt_chars, lit(0)) + 1
    start = pmod(xxhash64("text"), n_start_positions).cast("int") + 1
    sampled = labelled.join(lookup(counts), "lang").filter(sample_key < quota_per_lang)
    excerpt = substring(or_empty(), start, config.excerpt_chars)
    excerpts = sampled.select(sample_key.alias("turn"), "lang", excerpt.alias("text"))
    rows = excerpts.orderBy("turn", "lang", "text").limit(config.max_examples).collect()
    return sorted(
        (row.lang, row.text) for row in rows if any(map(str.isalpha, row.text))
    )


def _generate_batches(
    texts: Sequence[bytes],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, truncating a third to mimic text endings and short texts."""
    data, offsets, sizes = _concatenate_texts(texts)
    while True:
        text_idx = rng.integers(len(texts), size=config.batch_windows)
        max_lengths = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, size=len(text_idx)), WINDOW_BYTES
        )
        lengths = np.minimum(max_lengths, sizes[text_idx])
        starts = offsets[text_idx] + rng.integers(sizes[text_idx] - lengths + 1)
        yield _extract_windows(data, starts, starts + lengths), labels[text_idx]


def _concatenate_texts(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(text) for text in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), compute_start_offsets(sizes), sizes


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(positions < stops, data.take(positions, mode="clip"), np.int64(PAD))
