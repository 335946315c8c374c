"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

Documents are TF-IDF vectors over the discriminative terms, with document frequencies from the whole
corpus. Each out-of-vocabulary word adds one to a vector's squared norm and matches nothing, so a
single toxic word has less weight in a long text than in a short one.

Nearest examples are retrieved by exact cosine similarity from a block-max inverted index. Their
votes are weighted by similarity and calibrated to a probability by logistic regression. To avoid
overconfidence, it is fitted on votes for folds held out from both term selection and the index.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, size, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.block_max import BlockMaxIndex, SparseVector
from tickloom.llm.corpus import sample_by_hash, select_keyed_texts, lookup
from tickloom.llm.telling_terms import NUM_FOLDS, count_terms, select_terms
from tickloom.operators.slicing import task_count
from tickloom.workspace import materialize

_SCORE_SCHEMA = (
    "score double, evidence array<struct<example_id: long, cosine: double, label: int>>, "
    "top_terms array<string>"
)
# Vote features are small, so stronger regularisation would flatten the curve on a small sample.
_RIDGE_PENALTY = 0.005


@dataclass(frozen=True)
class NeighbourSettings:
    """The `max_*` limits bound the classifier's size, as every task holds it; `k` neighbours vote."""

    max_examples: int = 20_000
    max_terms: int = 20_000
    max_postings: int = 1_000_000
    k: int = 15
    evidence: int = 3


class BagOfWords(NamedTuple):
    """A text's discriminative terms, their frequencies, and its total word count."""

    terms: np.ndarray
    counts: np.ndarray
    n_words: int


class Example(NamedTuple):
    doc_id: int
    label: int
    fold: int
    bag: BagOfWords


class NeighbourIndex:
    """A nearest-neighbour index of examples. Terms with an `idf` weight of zero are excluded."""

    def __init__(self, examples: Sequence[Example], idf: np.ndarray, k: int) -> None:
        self.idf, self.k = idf, k
        vectorised = [(self.vector(example.bag), example) for example in examples]
        # Examples with the same top term share blocks, which keeps the block bounds tight.
        entries = sorted(
            (pair for pair in vectorised if len(pair[0][0])),
            key=lambda p: _top_term_key(p[0]),
        )
        self.index = BlockMaxIndex([vector for vector, _ in entries], len(idf))
        self.ids = np.array([example.doc_id for _, example in entries], np.int64)
        self.labels = np.array([example.label for _, example in entries], np.int64)

    def vector(self, bag: BagOfWords) -> SparseVector:
        is_selected = self.idf[bag.terms] > 0
        terms = bag.terms[is_selected]
        counts = bag.counts[is_selected]
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights + bag.n_words - counts.sum())

    def votes(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return an intercept term followed by the neighbours' weighted votes for labels 0 and 1."""
        weighted_votes = np.bincount(self.labels[neighbours], cosines**2, 2) / self.k
        return np.array([1.0, *np.sqrt(weighted_votes)])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Score the `text` of all `docs`, training on those in `labels` (`doc_id`, `toxic`: 0 or 1).

    Returns `doc_id`, `score`, `evidence` (the nearest examples) and `top_terms` (the text's
    highest-weighted terms). A score depends only on the text. Texts with no discriminative terms,
    including null and empty ones, have no neighbours and get the base rate observed for such texts,
    or zero if there are no labels.

    Null labels and ids are excluded from training, and duplicate texts become one example with
    their highest label. Ties between neighbours are broken deterministically. There is one output
    row per row of `docs`.
    """
    examples = _sample_examples(docs, labels, settings.max_examples)
    vocabulary, term_masks = select_terms(examples, settings.max_terms)
    term_counts = materialize(
        count_terms(select_keyed_texts(docs), vocabulary), "toxicity-terms"
    )
    idf = _compute_idf(term_counts, len(vocabulary))
    training_set = _collect_examples(examples, term_counts, settings.max_postings)
    coefs = _calibrate(training_set, idf * term_masks[:NUM_FOLDS], settings.k)
    knn = NeighbourIndex(training_set, idf * term_masks[NUM_FOLDS], settings.k)

    def score_bag(bag: BagOfWords) -> tuple[float, list[tuple], list[str]]:
        terms, weights = knn.vector(bag)
        neighbours, cosines = knn.index.nearest((terms, weights), settings.k)
        nearest = neighbours[: settings.evidence]
        evidence = zip(
            knn.ids[nearest].tolist(), cosines.tolist(), knn.labels[nearest].tolist()
        )
        top_terms = terms[np.argsort(-weights, kind="stable")[: settings.evidence]]
        score = _logistic(coefs @ knn.votes(neighbours, cosines))
        return score, list(evidence), [vocabulary[term] for term in top_terms]

    schema = StructType(
        [term_counts.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        default_result = score_bag(BagOfWords(np.zeros(0, np.int64), np.zeros(0), 0))
        for batch in filter(len, batches):
            results = [
                score_bag(bag) if len(bag.terms) else default_result
                for bag in _iter_bags(batch)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*results))], schema=arrow_schema
            )

    return term_counts.drop("text_hash").mapInArrow(score_batches, schema)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = materialize(
        sample_by_hash(binary_labels.dropna(), "doc_id", limit), "toxicity-sample"
    )
    texts = select_keyed_texts(docs).join(lookup(sample), "doc_id")
    ranked_row = struct((1 - col("label")).alias("rank"), "doc_id", "label", "text")
    deduplicated = texts.groupBy("text_hash").agg(F.min(ranked_row).alias("copy"))
    fold = pmod("text_hash", lit(NUM_FOLDS)).alias("fold")
    examples = deduplicated.select(
        "copy.doc_id", "text_hash", "copy.label", fold, "copy.text"
    )
    # Use a fixed partition count: tokenizing costs far more than the data size suggests.
    repartitioned = examples.repartition(task_count(docs.sparkSession), "doc_id")
    return materialize(repartitioned, "toxicity-examples")


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_freqs = np.zeros(n_terms)
    for term, count in (
        term_counts.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_freqs[term] = count
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_freqs))


def _collect_examples(
    examples: DataFrame, term_counts: DataFrame, max_postings: int
) -> list[Example]:
    example_lookup = lookup(examples.drop("text"))
    vectors = term_counts.join(example_lookup, ["doc_id", "text_hash"]).distinct()
    sizes = vectors.select("text_hash", size("terms").alias("size"))
    cumulative_postings = F.sum("size").over(Window.orderBy("text_hash"))
    within_budget = sizes.withColumn("used", cumulative_postings).where(
        col("used") <= max_postings
    )
    table = (
        vectors.join(within_budget, "text_hash", "left_semi")
        .toArrow()
        .sort_by("text_hash")
    )
    metadata = zip(*(table[name].to_pylist() for name in ("doc_id", "label", "fold")))
    bags = (bag for batch in table.to_batches() for bag in _iter_bags(batch))
    return [Example(*fields, bag) for fields, bag in zip(metadata, bags)]


def _calibrate(
    examples: Sequence[Example], idf_by_fold: np.ndarray, k: int
) -> np.ndarray:
    """Fit logistic regression on out-of-fold votes by Newton's method, with Platt's soft targets."""
    if not examples:
        return np.array([-np.inf, 0, 0])
    votes, labels = [], []
    for fold, idf in enumerate(idf_by_fold):
        knn = NeighbourIndex(
            [example for example in examples if example.fold != fold], idf, k
        )
        for example in (example for example in examples if example.fold == fold):
            nearest = knn.index.nearest(knn.vector(example.bag), k)
            votes.append(knn.votes(*nearest))
            labels.append(example.label)
    features, n_pos = np.array(votes), sum(labels)
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    coefs = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * coefs
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max() / 4)
    return coefs


def _iter_bags(batch: pa.RecordBatch) -> Iterator[BagOfWords]:
    ends = np.cumsum(batch["terms"].value_lengths().to_numpy())
    lists = (
        np.split(batch[name].flatten().to_numpy(), ends) for name in ("terms", "counts")
    )
    return map(BagOfWords, *lists, batch["n_words"].to_pylist())


def _top_term_key(vector: SparseVector) -> tuple[int, float]:
    terms, weights = vector
    return terms[weights.argmax()], -weights.max()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
