from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tickloom.llm.token_counts import (
    OverlapPolicy,
    allocate_tokens,
    count_tokens,
    concat_fields,
    split_sections,
)
from tickloom.llm.vocabularies import Vocabulary


def spans(min_length):
    return st.lists(
        st.tuples(st.integers(0, 25), st.integers(min_length, 8)), max_size=8
    ).map(lambda pairs: sorted((start, start + length) for start, length in pairs))


def load_reference_tokenizer(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=Vocabulary.read(name).content).encode
    tokenizer = Tokenizer.from_buffer(
        Vocabulary.read(name.replace(".tiktoken", ".json")).content
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@given(spans(1), spans(0), st.sampled_from(OverlapPolicy))
def test_allocation_matches_per_character_reference(tokens, sections, policy):
    expected = [0.0] * (len(sections) + 1)
    for token in tokens:
        section_ids = (
            next((n for n, s in enumerate(sections) if offset in range(*s)), None)
            for offset in range(*token)
        )
        overlaps = Counter(
            section_id for section_id in section_ids if section_id is not None
        ) or Counter([len(sections)])
        section_by_policy = {
            OverlapPolicy.FIRST: min(overlaps),
            OverlapPolicy.LAST: max(overlaps),
            OverlapPolicy.LARGEST: max(overlaps, key=overlaps.get),
        }
        for section_id, n_chars in overlaps.items():
            expected[section_id] += (
                section_id == section_by_policy[policy]
                if policy in section_by_policy
                else n_chars / overlaps.total()
            )
    bounds = np.array(sections, np.int64).reshape(-1, 2).T
    counts, _ = allocate_tokens(
        np.array(tokens, np.int64).reshape(-1, 2), *bounds, policy
    )
    assert counts.tolist() == pytest.approx(expected)


def test_tiktoken_and_json_vocabularies_produce_identical_spans():
    tiktoken_vocab = Vocabulary.read("byte_bpe_50k.tiktoken")
    json_vocab = Vocabulary.read("byte_bpe_50k.json")
    for text in [
        *EDGE_CASE_TEXTS[1:-1],
        "it's <|endoftext|>  \n\nx",
        "a" + "\n" * 1_100_001 + " b",
    ]:
        assert np.array_equal(tiktoken_vocab.spans(text), json_vocab.spans(text))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_line_token_counts_sum_to_document_total(spark, name):
    texts, ids = with_edge_case_rows([generate_text(0, 100), "<|endoftext|>\n\n\n  x"])
    rows = collect_rows(
        count_tokens(
            create_documents_df(spark, texts, ids),
            split_sections(),
            Vocabulary.read(name),
        )
    )
    encode = load_reference_tokenizer(name)
    expected = Counter()
    actual = Counter()
    for doc_id, text in zip(ids, texts):
        expected[doc_id] += len(encode(text or ""))
    for row in rows:
        actual[row["doc_id"]] += row["n_tokens"]
    assert actual == expected
    assert len(rows) == sum((text or "").count("\n") + 1 for text in texts)


@pytest.mark.parametrize(
    ("crossing", "counts"),
    [
        (OverlapPolicy.FIRST, [2, 1]),
        (OverlapPolicy.LAST, [1, 2]),
        (OverlapPolicy.LARGEST, [1, 2]),
        (OverlapPolicy.SHARED, [1.25, 1.75]),
    ],
)
def test_token_spanning_two_fields_follows_overlap_policy(spark, crossing, counts):
    docs = spark.createDataFrame(
        [(1, "More in", "formation here")], "doc_id long, head string, body string"
    )
    text, sections = concat_fields(["head", "body"], separator="")
    counts_df = count_tokens(docs, sections, Vocabulary.read(), crossing, text)
    expected = [(0, "head", counts[0], 1, 3), (1, "body", counts[1], 1, 3)]
    assert (
        collect_sorted_tuples(
            counts_df, "section_no", "section", "n_tokens", "n_crossing", "doc_tokens"
        )
        == expected
    )


def test_tokens_outside_all_sections_are_counted_in_null_section(spark):
    docs = spark.createDataFrame(
        [(1, "Hi", None)], "doc_id long, head string, body string"
    )
    text, sections = concat_fields(["head", "body"], separator="\n")
    for input_sections, expected in [
        (sections, [(None, 1), ("body", 0), ("head", 1)]),
        (when(lit(False), sections), [(None, 2)]),
    ]:
        counts_df = count_tokens(docs, input_sections, Vocabulary.read(), text=text)
        assert collect_sorted_tuples(counts_df, "section", "n_tokens") == expected


def test_empty_input_returns_no_sections(spark):
    assert count_tokens(
        create_documents_df(spark, []), split_sections(), Vocabulary.read()
    ).isEmpty()
