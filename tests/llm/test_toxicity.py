"""Tests for toxicity scoring. Nonsense words are used in place of real insults."""

from random import Random

import numpy as np
import pytest

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.documents import create_documents_df, generate_text, with_edge_case_rows
from tickloom.llm import queries
from tickloom.llm.block_max import BlockMaxIndex
from tickloom.llm.telling_terms import NUM_FOLDS, select_terms
from tickloom.llm.toxicity import NeighbourSettings, score_toxicity
from tickloom.sources.tables import load_table

INSULTS = ["grozzle", "snerk", "vlump", "quorx"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(number):
    rng = Random(number)
    words = generate_text(number, 40 + number % 90).split()
    for _ in range(3 * (number % 5 == 1)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize() + "!")
    return " ".join(words)


def sparse(dense):
    return np.flatnonzero(dense), dense[dense > 0]


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_index_prunes_blocks_and_returns_exact_top_k(k, monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3040, 40)) * (
        rng.random((3040, 40)) < 0.6 / np.arange(1, 41)
    )
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    indexed_vectors = dense[40:][np.argsort(dense[40:].argmax(axis=1))]
    index = BlockMaxIndex(list(map(sparse, indexed_vectors)), 40)
    visited_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: visited_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    for query in dense[:40]:
        cosines = (indexed_vectors @ query).round(12)
        expected_rows = [
            row for row in np.argsort(-cosines, kind="stable")[:k] if cosines[row] > 0
        ]
        rows, scores = index.nearest(sparse(query), k)
        assert rows.tolist() == expected_rows and scores == pytest.approx(
            cosines[expected_rows]
        )
    assert k > 15 or len(visited_blocks) < 40 * index.n_blocks / 2


def test_term_selection_normalizes_for_document_length(spark):
    # Toxic texts are 30 times longer, so they contain most ordinary words far more often.
    toxic = [
        (n % NUM_FOLDS, 1, generate_text(n, 1200) + " snerk" * 3) for n in range(20)
    ]
    clean = [(n % NUM_FOLDS, 0, generate_text(n, 40)) for n in range(20, 3020)]
    examples = spark.createDataFrame(toxic + clean, "fold int, label int, text string")
    terms, selection_mask = select_terms(examples, 1000)
    assert terms[0] == "snerk" and selection_mask[:, 0].all() and len(terms) < 20


def test_unlabelled_texts_are_scored_by_labelled_neighbours(spark):
    text_with_toxic_suffix = generate_text("long", 3000) + " snerk vlump" * 40
    texts, ids = with_edge_case_rows(
        [*map(text_of, range(600)), text_with_toxic_suffix, text_of(1)]
    )
    labels = [(n, int(n % 5 == 1)) for n in range(400)] + [
        (1, 1),
        (None, 1),
        (402, None),
        (9999, 1),
    ]
    scored = collect_rows(
        score_toxicity(
            create_documents_df(spark, texts, ids),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )
    )
    by_id = {row["doc_id"]: row for row in scored}
    assert len(scored) == len(texts) and all(0 <= row["score"] <= 1 for row in scored)
    assert {n for n, row in by_id.items() if row["score"] >= 0.5} == {
        *range(1, 600, 5),
        600,
        601,
    }
    assert by_id[601] | {"doc_id": 1} == by_id[1]
    assert set(by_id[501]["top_terms"]) <= set(INSULTS)
    assert [
        (e["example_id"] % 5, e["example_id"] < 400, e["label"])
        for e in by_id[501]["evidence"]
    ] == [(1, True, 1)] * 3


def test_scores_are_calibrated_with_label_noise_and_subsampling(spark):
    rng = Random(0)
    labels = [
        (n, int(rng.random() < (0.7 if n % 5 == 1 else 0.02))) for n in range(3000)
    ]
    docs = create_documents_df(spark, list(map(text_of, range(3500))))
    settings = NeighbourSettings(max_examples=2000)
    scored = score_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA), settings)
    scores = collect_sorted_tuples(scored.filter("doc_id >= 3000"), "doc_id", "score")
    assert np.mean([score for n, score in scores if n % 5 == 1]) == pytest.approx(
        0.7, abs=0.07
    )
    assert np.mean([score for n, score in scores if n % 5 != 1]) == pytest.approx(
        0.02, abs=0.015
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_handles_single_class_or_empty_labels(spark, labels, expected):
    scored = score_toxicity(
        create_documents_df(spark, ["a b", None]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert [row["score"] >= 0.5 for row in collect_rows(scored)] == [expected] * 2


def test_empty_input_returns_no_scores(spark):
    assert score_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    ).isEmpty()


def test_held_out_predictions_mostly_match_labels(spark, recorded_dir):
    held_out = queries.toxicity_scores(spark, recorded_dir).filter("held_out")
    pairs = collect_sorted_tuples(
        held_out.join(load_table(spark, recorded_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert pairs.count((0, 1)) <= 1 and pairs.count((1, 1)) > pairs.count((1, 0))
