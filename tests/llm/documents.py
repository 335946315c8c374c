"""Small document tables. All text, names, numbers and keys in these tests are synthetic."""

from random import Random

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash named_id words size value score spans count bits salt root first kept quality votes "
    "origin offset block shard weight item doc label fold parts start end row"
).split()
_SYLLABLES = "ka lo mi ne su ra to vi be da fu go hi ja pe".split()


def generate_text(seed, n_words: int, syllables=_SYLLABLES) -> str:
    """Generate deterministic synthetic text with 12 words per sentence and 3 sentences per line."""
    rng, words = Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 3, 4))))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        words.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÄB c\u00a0d\u2003e \x1c \x00 İ",
    "𝔘𝔫𝔦 😀😀 e\u0301 中文 \ufeffmark",
    "line\nline\r\n\n \nline\n",
    "x" * 70_000,
    generate_text("long", 30_000),
]


def create_documents_df(spark, texts, ids=None, langs=None, sources=None):
    """Create a DataFrame with the standard columns, plus extra ones to test name collisions."""
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        langs or [None] * len(texts),
        sources or [None] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    table = pa.table(columns, schema=SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(texts), pa.string()))
    return spark.createDataFrame(table)


def with_edge_case_rows(texts: list) -> tuple[list, list]:
    """Append edge cases, a duplicate of row 0 and a null-ID row. Return texts and zero-based IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    return [*texts, texts[0], generate_text("no id", 40)], [*range(len(texts)), 0, None]
