"""Detect credentials using regex patterns and a randomness score.

Two character-level Markov chains are trained on labelled samples, one on random keys and one on
ordinary identifiers. A long token is flagged as a secret if its log-likelihood ratio clearly favours
the first. Transition counting and token scoring use Spark built-in functions.
"""

import json
import math
from collections import Counter
from dataclasses import dataclass
from itertools import product
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    explode,
    from_json,
    instr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from tickloom.llm.arrays import bind
from tickloom.llm.corpus import or_empty
from tickloom.llm.spans import Detector, find_spans

ALPHABET = ascii_letters + digits + "+/_-"
# One state per alphabet character, plus state zero for all other characters.
NUM_STATES = len(ALPHABET) + 1
# Interpolation weight of the unigram probability in each transition probability.
BACKOFF = 0.1
MIN_RATIO = 10.0
MIN_RATIO_PER_CHARACTER = 0.35
BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
    r"([A-Za-z0-9+/_.=-]++)"
)
_LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
# Numbers and UUIDs also look random, but they are identifiers rather than credentials.
_NUMBER_OR_UUID = r"^(?:[^A-Za-z]*+|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})$"


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log ratios: ln P(next | previous) for secrets minus that for identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        def sum_log_ratios(table: Column) -> Column:
            return aggregate(
                _encode_transitions(token), lit(0.0), lambda acc, i: acc + table[i]
            )

        return bind(
            from_json(lit(json.dumps(self.log_ratios)), "array<double>"), sum_log_ratios
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all `samples` (`text`, `is_secret`), ignoring rows with a null.

    Only the transition counts, at most two per pair of states, are collected to the driver.
    """
    transitions = samples.select(
        "is_secret", explode(_encode_transitions(or_empty())).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, step, count in (
        transitions.dropna().groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][divmod(step, NUM_STATES)] = count
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(round(math.log(p_secret / p_plain), 3) for p_secret, p_plain in probs)
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_ratio: float = MIN_RATIO,
    min_ratio_per_character: float = MIN_RATIO_PER_CHARACTER,
) -> DataFrame:
    """Return `doc_id` and the `spans` of secrets in each `text`, scored by log-likelihood ratio.

    Three kinds are always reported: `assign` (a name such as password with a value of eight or more
    characters, both in the span), `access` (a cloud access key id) and `hex` (32 or more digits).
    Any other token of 16 or more characters is reported as `random` if it meets both ratio
    thresholds. Null and empty texts have no spans. There is one output row per input row, including
    duplicates and rows with null ids.
    """

    def score_assignment(match: Column, _: Column) -> Column:
        value = regexp_extract(match, _ASSIGNMENT, 1)
        return when(length(value) >= 8, model.log_ratio(value))

    def score_match(match: Column, _: Column) -> Column:
        return model.log_ratio(match)

    def score_random_token(match: Column, _: Column) -> Column:
        threshold = min_ratio_per_character * length(match)
        score = bind(
            model.log_ratio(match), lambda ratio: when(ratio >= threshold, ratio)
        )
        return when(~match.rlike(_NUMBER_OR_UUID), score)

    detectors = (
        Detector("assign", _ASSIGNMENT, score_assignment, base=True, triggers=":="),
        Detector(
            "access", "AKIA[A-Z0-9]{12,}+", score_match, base=True, triggers=["AKIA"]
        ),
        Detector("hex", "[0-9a-f]{32,}+", score_match, base=True),
        Detector("random", _LONG_TOKEN, score_random_token),
    )
    return docs.select(
        "doc_id", find_spans(or_empty(), detectors, min_ratio).alias("spans")
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of adjacent characters as an index into the transition table."""

    def encode_pairs(states: Column) -> Column:
        return transform(
            F.slice(states, 2, size(states)),
            lambda state, i: states[i] * NUM_STATES + state,
        )

    return bind(
        transform(split(token, ""), lambda c: instr(lit(ALPHABET), c)), encode_pairs
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return smoothed transition probabilities in row-major order."""
    outgoing, incoming = Counter(), Counter()
    for (src, dst), count in counts.items():
        outgoing[src] += count
        incoming[dst] += count
    unigram_probs = [
        (incoming[state] + 1) / (incoming.total() + NUM_STATES)
        for state in range(NUM_STATES)
    ]
    return [
        BACKOFF * unigram_probs[dst]
        + (1 - BACKOFF) * (counts[src, dst] + unigram_probs[dst]) / (outgoing[src] + 1)
        for src, dst in product(range(NUM_STATES), repeat=2)
    ]
