import numpy as np
import pytest

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.documents import create_documents_df, generate_text, with_edge_case_rows
from tickloom.llm import queries
from tickloom.llm.byte_gru import PAD, Network
from tickloom.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tickloom.sources.tables import load_table

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "other": ["жи", "ло", "ка"]}
FAST_TRAINING_CONFIG = TrainingConfig(max_examples=90, steps=120, batch_windows=32)


def sample(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = ["up"] * 400 + ["down"] * 40 + ["other"] * 3
    texts = [sample(lang, n, 60) for n, lang in enumerate(langs)]
    return train_language_model(
        create_documents_df(
            spark, [*texts, None, "123", "abc"], langs=[*langs, "a", "b", None]
        ),
        FAST_TRAINING_CONFIG,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 4, rng)))
    windows = rng.integers(5, size=(7, 4))
    classes = np.array([0, 1, 2, 1])
    windows[3:, 1] = PAD

    def compute_loss(perturbed):
        return -np.log(perturbed.label(windows)[:, classes, np.arange(4)])[
            windows != PAD
        ].mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        delta[PAD:] = 0
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + d}))
            for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = Network.random(2, 4, np.random.default_rng(0))
    probs = network.label(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))
    padded_probs = network.label(np.array([[1], [2], [3], [PAD], [PAD]]))
    assert padded_probs[:3, :, 0] == pytest.approx(probs[:, :, 0], abs=1e-6)
    assert len(set(probs[1, 0])) == 3


def test_learns_byte_sequences_and_rare_languages(spark, model):
    langs = list(SYLLABLES) * 20
    docs = create_documents_df(
        spark, [sample(lang, -n, 6) for n, lang in enumerate(langs)], langs=["up"] * 60
    )
    assert model.languages == sorted(SYLLABLES)
    assert collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == list(enumerate(langs))


def test_probabilities_are_pooled_over_the_whole_text(spark, model):
    (row,) = collect_rows(
        identify_languages(
            create_documents_df(
                spark, [sample("up", 0, 5000) + sample("down", 1, 15_000)]
            ),
            model,
        )
    )
    assert (row["lang_pred"], row["score"]) == ("down", pytest.approx(0.75, abs=0.05))
    assert sum(dict(row["probabilities"]).values()) == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    texts, ids = with_edge_case_rows(["abc", "12 ½ 😀 _"])
    rows = collect_rows(
        identify_languages(create_documents_df(spark, texts, ids), model)
    )
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    assert {row["doc_id"] for row in rows if row["lang_pred"] == "und"} == {1, 2, 3, 4}


@pytest.mark.parametrize(("langs", "expected"), [([], ("und", 0)), (["up"], ("up", 1))])
def test_fewer_than_two_languages(spark, langs, expected):
    trained_model = train_language_model(
        create_documents_df(spark, ["abc"] * len(langs), langs=langs)
    )
    assert collect_sorted_tuples(
        identify_languages(create_documents_df(spark, ["x"]), trained_model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_languages(create_documents_df(spark, []), trained_model).isEmpty()


def test_accuracy_on_held_out_documents(spark, recorded_dir):
    held_out_df = queries.document_languages(spark, recorded_dir).filter("held_out")
    pairs = collect_sorted_tuples(
        held_out_df.join(load_table(spark, recorded_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(pairs) > 200
        and np.mean([lang == predicted for lang, predicted in pairs]) > 0.98
    )
