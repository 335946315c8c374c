import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import create_documents_df, generate_text, with_edge_case_rows
from tickloom.llm import queries
from tickloom.llm.quality import (
    QUALITY_RULES,
    QualityRule,
    fit_label_model,
    score_quality,
)
from tickloom.sources.tables import load_table

LOW_QUALITY_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:12] for _ in range(6)),
    lambda words: " ".join(str(7919 * n) for n, _ in enumerate(words)),
]


def counted_by_hand(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_text_metrics_match_reference_implementation(spark):
    phrase = "a b c d e f g h i"
    boundary_texts = [f"{phrase} {generate_text(1, n)} {phrase}" for n in (41, 42)]
    adjacent_texts = [
        "a b c d",
        "e f g h a b c d e f g h",
        "z " * 8,
        "z " * 9,
        "<a> & #1 100% |*$",
    ]
    texts, ids = with_edge_case_rows(
        [generate_text(0, 19), generate_text(0, 20), *boundary_texts, *adjacent_texts]
    )
    expected = list(map(counted_by_hand, ids, texts))
    assert [row["base_failed"] for row in expected[:4]] == [True, False, True, False]
    scored_df = score_quality(create_documents_df(spark, texts, ids))
    assert_same_rows(scored_df.select(*expected[0]), expected)
    assert scored_df.filter(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


@pytest.mark.parametrize("n_junk", [0, 5, 100])
def test_keeps_only_prose_regardless_of_class_balance(spark, n_junk):
    low_quality = [
        LOW_QUALITY_GENERATORS[n % len(LOW_QUALITY_GENERATORS)](
            generate_text(-n, 80).split()
        )
        for n in range(n_junk)
    ]
    scored_df = score_quality(
        create_documents_df(
            spark, [generate_text(n, 20 + 3 * n) for n in range(100)] + low_quality
        )
    )
    assert {row["doc_id"] for row in collect_rows(scored_df.filter("kept"))} == set(
        range(100)
    )


def test_scoring_is_robust_to_noisy_rule(spark):
    noisy_rule = QualityRule("coin", "n_words % 2", 0, 1)
    low_quality = [
        LOW_QUALITY_GENERATORS[n % 3](generate_text(-n, 60 + n).split())
        for n in range(60)
    ]
    docs = create_documents_df(
        spark, [generate_text(n, 40 + n) for n in range(300)] + low_quality
    )
    scored_df = score_quality(docs, [*QUALITY_RULES[:-1], noisy_rule])
    assert {row["doc_id"] for row in collect_rows(scored_df.filter("kept"))} == set(
        range(300)
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.7, 0.9, 0.8, 0.5, 0.6])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_predictions_match_held_out_labels(spark, recorded_dir):
    labels_df = load_table(spark, recorded_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    scored_df = queries.quality_scores(spark, recorded_dir).filter("NOT base_failed")
    assert (
        np.mean(
            [
                r["kept"] == r["good"]
                for r in collect_rows(scored_df.join(labels_df, "doc_id"))
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_empty_or_blank_input_keeps_no_documents(spark, texts):
    assert [
        row["kept"]
        for row in collect_rows(score_quality(create_documents_df(spark, texts)))
    ] == [False] * len(texts)
