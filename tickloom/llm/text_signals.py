"""Surface-level text statistics used by the quality rules."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_texts, compute_start_offsets
from tickloom.llm.corpus import select_keyed_texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SIGNALS = {
    "n_words": "runs without a space, tab or line break",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in eight-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_letters": "letters and their combining marks",
    "n_capitals": "upper-case letters",
    "n_digits": "digits and other numerals",
    "n_bare_words": "words without a letter or digit",
    "n_noisy_words": "words that hold a character other than a letter or digit twice running",
    "n_stutters": "words that equal the word before",
    "n_distinct_words": "different words",
    "n_distinct_pairs": "different pairs of neighbouring words",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `SIGNALS` of each `text` (all zero if it has no words)."""
    return map_texts(
        select_keyed_texts(docs),
        _compute_batch_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def _compute_batch_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute signals on dictionary-encoded words, so each distinct word is inspected only once."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = words.indices.to_numpy()

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    n_words = count_per_text(text_ids)
    # Re-encode each (text, word) combination as a 32-bit id so that a bigram fits in one long.
    text_words = pa.array((text_ids << 32) | word_ids).dictionary_encode()
    entry_ids = text_words.indices.to_numpy()
    text_by_entry = text_words.dictionary.to_numpy() >> 32
    bigrams = ((entry_ids[:-1].astype(np.int64) << 32) | entry_ids[1:])[
        text_ids[:-1] == text_ids[1:]
    ]
    line_counts = [
        _line_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    features = _compute_word_features(words.dictionary)
    return {
        **{
            name: _segment_sums(values[word_ids], n_words)
            for name, values in features.items()
        },
        "n_words": n_words,
        "n_lines": [total for total, _ in line_counts],
        "n_dup_lines": [total - distinct for total, distinct in line_counts],
        "n_repeat_words": count_per_text(
            text_ids[_in_repeated_window(text_ids, word_ids)]
        ),
        "n_stutters": count_per_text(text_ids[1:][entry_ids[1:] == entry_ids[:-1]]),
        "n_distinct_words": count_per_text(text_by_entry),
        "n_distinct_pairs": count_per_text(
            text_by_entry[pc.unique(bigrams).to_numpy() >> 32]
        ),
    }


def _compute_word_features(words: pa.Array) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    encoded = pa.array(code_points).dictionary_encode()
    alphabet = list(map(chr, encoded.dictionary.to_pylist()))
    char_ids = encoded.indices.to_numpy()

    def in_category(*prefixes: str) -> np.ndarray:
        matches = [
            unicodedata.category(character).startswith(prefixes)
            for character in alphabet
        ]
        return np.array(matches, bool)[char_ids]

    is_letter = in_category("L", "M")
    is_digit = in_category("N")
    is_repeated_symbol = (
        (code_points == np.roll(code_points, 1)) & ~is_letter & ~is_digit
    )
    is_repeated_symbol[compute_start_offsets(lengths)] = False
    return {
        "word_chars": lengths,
        "n_symbols": _segment_sums(
            np.array([c in SYMBOLS for c in alphabet], bool)[char_ids], lengths
        ),
        "n_letters": _segment_sums(is_letter, lengths),
        "n_capitals": _segment_sums(in_category("Lu"), lengths),
        "n_digits": _segment_sums(is_digit, lengths),
        "n_bare_words": _segment_sums(is_letter | is_digit, lengths) == 0,
        "n_noisy_words": _segment_sums(is_repeated_symbol, lengths) > 0,
    }


def _in_repeated_window(text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Flag the words in any window that occurs more than once in the same text.

    Windows are compared exactly, using the bytes of their text id and word ids.
    """
    mask = np.zeros(len(word_ids), bool)
    if len(word_ids) < REPEAT_WINDOW:
        return mask
    start_text = text_ids[: 1 - REPEAT_WINDOW]
    end_text = text_ids[REPEAT_WINDOW - 1 :]
    windows = np.empty((len(start_text), REPEAT_WINDOW + 1), np.int32)
    windows[:, 0] = np.where(start_text == end_text, start_text, -1)
    windows[:, 1:] = sliding_window_view(word_ids, REPEAT_WINDOW)
    binary_type = pa.binary(windows[0].nbytes)
    packed = pa.Array.from_buffers(
        binary_type, len(windows), [None, pa.py_buffer(windows)]
    )
    window_ids = packed.dictionary_encode().indices.to_numpy()
    repeat_starts = np.flatnonzero(
        (np.bincount(window_ids)[window_ids] > 1) & (start_text == end_text)
    )
    for offset in range(REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(sizes), np.int64)
    sums[sizes > 0] = np.add.reduceat(
        values, compute_start_offsets(sizes)[sizes > 0], dtype=np.int64
    )
    return sums
