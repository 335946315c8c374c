"""Quality filtering with weak supervision.

Each rule votes on a document or abstains. Expectation-maximisation estimates each rule's accuracy
on good and bad documents using only the agreement between rules (Dawid and Skene, 1979). Documents
are scored by their posterior probability of being good, so a single unreliable rule can't reject a
document as it could if every rule had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from tickloom.llm.text_signals import compute_text_signals
from tickloom.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The model is fitted on one row per distinct vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 13


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule on `measure`, a SQL expression over the `compute_text_signals` columns.

    Votes good at or below `good_up_to` and bad at or above `bad_from`. Abstains when the value is
    between the thresholds or null.
    """

    name: str
    measure: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value <= self.good_up_to, 1)
            .when(value >= self.bad_from, -1)
            .otherwise(0)
        )


# None of these rules depends on language-specific vocabulary.
QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.25),
    QualityRule(
        "punctuation", "1 - try_divide(n_letters + n_digits, word_chars)", 0.1, 0.22
    ),
    QualityRule("numbers", "try_divide(n_digits, word_chars)", 0.1, 0.6),
    QualityRule("few_letters", "1 - try_divide(n_letters, word_chars)", 0.15, 0.65),
    QualityRule("bare_words", "try_divide(n_bare_words, n_words)", 0.08, 0.25),
    QualityRule("noisy_words", "try_divide(n_noisy_words, n_words)", 0.05, 0.25),
    QualityRule("shouting", "try_divide(n_capitals, n_letters)", 0.2, 0.5),
    QualityRule(
        "word_length", "abs(ln(try_divide(word_chars, 5 * n_words)))", 0.4, 1.0
    ),
    QualityRule("stutter", "try_divide(n_stutters, n_words)", 0.05, 0.25),
    QualityRule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.15,
        0.22,
    ),
    QualityRule(
        "repeated_pairs", "1 - try_divide(n_distinct_pairs + 1, n_words)", 0.25, 0.45
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, nullif(n_lines, 1))", 0.1, 0.5
    ),
    QualityRule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.1, 0.35),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray | float
    accuracy_on_bad: np.ndarray | float

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and the log-likelihood ratios of good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        prior, good_weights, bad_weights = self.weights()
        evidence = (
            when(votes[i] == 1, float(good_weight))
            .when(votes[i] == -1, float(bad_weight))
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights, bad_weights)
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


# The prior assumes a rule rarely flags good text and detects only one of several kinds of bad text.
# It adds a pseudocount of PRIOR_DOCUMENTS per class, which stabilises tiny or fully clean corpora.
PRIOR = LabelModel(good_share=0.8, accuracy_on_good=0.99, accuracy_on_bad=0.25)
PRIOR_DOCUMENTS = 20


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row's `text` with a label model fitted on the votes for all rows.

    Returns the `compute_text_signals` columns, then `base_failed` (too short or too repetitive,
    regardless of votes), `kept`, `quality` (the posterior) and `votes` (1, -1 or 0, in the order of
    `rules`). The `min_probability` threshold is inclusive. Null and empty texts have no words and
    fail. Duplicate rows are preserved and get the same result; a null `doc_id` is passed through.
    """
    signals = materialize(compute_text_signals(docs), "quality-signals")
    votes_df = signals.withColumn(
        "votes", array(*(rule.vote().cast("byte") for rule in rules))
    )
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return votes_df.withColumn("quality", quality).select(
        *signals.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= min_probability)).alias("kept"),
        "quality",
        "votes",
    )


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit on the `votes` column. Spark counts vote patterns once; EM steps only reweight them."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    votes = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_rules)
    )
    order = np.lexsort(votes.T)
    counts = pattern_counts["count"].to_numpy()[order]
    voted_good = votes[order] > 0
    voted_bad = votes[order] < 0

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: float
    ) -> np.ndarray:
        return (successes + PRIOR_DOCUMENTS * prior_rate) / (trials + PRIOR_DOCUMENTS)

    model = PRIOR
    prev_posterior = np.zeros(len(counts))
    for _ in range(max_steps):
        prior, good_weights, bad_weights = model.weights()
        posterior = 1 / (
            1
            + np.exp(
                -prior
                - (voted_good * good_weights + voted_bad * bad_weights).sum(axis=1)
            )
        )
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            smoothed_rate(good_counts.sum(), counts.sum(), PRIOR.good_share),
            smoothed_rate(
                good_counts @ voted_good,
                good_counts @ (voted_good | voted_bad),
                PRIOR.accuracy_on_good,
            ),
            smoothed_rate(
                bad_counts @ voted_bad,
                bad_counts @ (voted_good | voted_bad),
                PRIOR.accuracy_on_bad,
            ),
        )
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-7):
            break
        prev_posterior = posterior
    return model
