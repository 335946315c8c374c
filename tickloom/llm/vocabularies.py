"""Load public tokenizer files as functions that map text to token character spans."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np

from tickloom.llm.batches import compute_start_offsets

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern expected by byte-level BPE vocabularies stored as rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN overflows the regex stack on very long whitespace runs, so they are encoded
# separately. Each match ends where SPLIT_PATTERN would also split.
_LONG_WHITESPACE_PATTERN = r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{65536,}(?![\S\x1c-\x1f])"

SpanTokenizer = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialised with each task so executors don't need the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(
        cls, name: str = DEFAULT_FILE, directory: str | None = None
    ) -> "Vocabulary":
        """Read a `.tiktoken`, tokenizers `.json` or SentencePiece `.model` file from `directory`.

        The directory defaults to the `TOKENIZER_DIR` environment variable.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _TOKENIZER_LOADERS:
            raise ValueError(f"{name}: expected one of {', '.join(_TOKENIZER_LOADERS)}")
        return cls(path.suffix, path.read_bytes())

    @cached_property
    def spans(self) -> SpanTokenizer:
        """A function that encodes a whole text to one (start, end) row per token, in code points.

        No special tokens are added, and any in the input are encoded as ordinary text.
        """
        return _TOKENIZER_LOADERS[self.suffix](self.content)


def _load_tiktoken(content: bytes) -> SpanTokenizer:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    length_by_rank = np.zeros(max(ranks.values()) + 1, np.int64)
    length_by_rank[list(ranks.values())] = list(map(len, ranks))
    encodings = {}

    def encode(text: str, pattern: str) -> np.ndarray:
        if pattern not in encodings:
            encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return encodings[pattern].encode_to_numpy(text, disallowed_special=())

    def compute_spans(text: str) -> np.ndarray:
        matches = (
            re.finditer(_LONG_WHITESPACE_PATTERN, text) if len(text) >= 65536 else ()
        )
        segments = pairwise(
            [0, *(pos for match in matches for pos in match.span()), len(text)]
        )
        encoded_segments = [
            encode(text[start:stop], r"\s++" if i % 2 else SPLIT_PATTERN)
            for i, (start, stop) in enumerate(segments)
        ]
        lengths = length_by_rank[np.concatenate(encoded_segments)]
        byte_to_char = (
            np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
        )
        byte_starts = compute_start_offsets(lengths)
        return np.stack(
            [byte_to_char[byte_starts], byte_to_char[byte_starts + lengths - 1] + 1], 1
        )

    return compute_spans


def _load_json_tokenizer(content: bytes) -> SpanTokenizer:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the post-processor, which would trim whitespace from the offsets.
    tokenizer.post_processor = None
    tokenizer.encode_special_tokens = True
    return lambda text: _expand_empty_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets
    )


def _load_sentencepiece(content: bytes) -> SpanTokenizer:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: _expand_empty_spans(
        processor.encode(text, return_type="offset_mapping")["offsets"]
    )


def _expand_empty_spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    """Extend zero-width spans (partial characters or word markers) to cover the next character."""
    spans = np.array(offsets, np.int64).reshape(-1, 2)
    spans[:, 1] = np.maximum(spans[:, 1], spans[:, 0] + 1)
    return spans


_TOKENIZER_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_json_tokenizer,
    ".model": _load_sentencepiece,
}
