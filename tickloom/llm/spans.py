"""Find, report and mask regex matches using only Spark built-in functions.

Spans are stored as an array in each document's row, so scanning needs no shuffle. Offsets are
zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tickloom.llm.arrays import bind, running

CONTEXT_CHARS = 40
_SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string, score double, base boolean>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """A rule for one kind of span: the leftmost non-overlapping matches of `pattern`.

    `score` takes a match and its surrounding text, and returns null to drop the match. Matches of a
    `base` detector are exempt from the score threshold. If `triggers` are given, texts that contain
    none of them can't match and are skipped.
    """

    kind: str
    pattern: str
    score: Callable[[Column, Column], Column]
    base: bool = False
    triggers: Sequence[str] = ()


def find_spans(text: Column, detectors: Sequence[Detector], min_score: float) -> Column:
    """Return the spans in a non-null text, sorted by start and then by the order of `detectors`.

    Each has `kind`, `start`, `end`, `score` and `base`. A non-base span must score at least
    `min_score`, and must not be fully contained in a base span.
    """
    candidates = F.filter(
        concat(
            *(
                _find_candidate_spans(text, detector, rank)
                for rank, detector in enumerate(detectors)
            )
        ),
        lambda span: span["score"].isNotNull()
        & (span["base"] | (span["score"] >= min_score)),
    )

    def drop_contained(spans: Column) -> Column:
        def filter_by_end(max_base_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_base_ends[i])
            )

        base_ends = transform(
            spans, lambda span: when(span["base"], span["end"]).otherwise(0)
        )
        return bind(running(base_ends, greatest), filter_by_end)

    fields = ("kind", "start", "end", "score", "base")
    filtered = bind(sort_array(candidates), drop_contained)
    return transform(
        filtered, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, such as `[EMAIL]`.

    Overlapping spans are merged under the first one's tag. Text without spans, including null text,
    is returned unchanged.
    """

    def rebuild(bound_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (stop - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(bound_spans, render_gap_and_tag), ""), suffix
        )

    def apply_mask(bound_spans: Column) -> Column:
        max_ends = running(transform(bound_spans, lambda span: span["end"]), greatest)
        # A fixed-width encoding allows slicing without scanning from the start of the text.
        encoded = encode(text, "UTF-32")
        masked = bind(
            encoded,
            lambda utf32: bind(
                max_ends, lambda ends: rebuild(bound_spans, utf32, ends)
            ),
        )
        return when(size(bound_spans) > 0, masked).otherwise(text)

    return bind(spans, apply_mask)


def span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Build an audit row per `doc_id` that includes none of the source text.

    It has a count per base kind, the SHA-256 of the base spans serialised as comma-separated
    `kind:start:end` entries, all `spans` in the same format, and their `scores`.
    """

    def serialise(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(serialise(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        serialise(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def _find_candidate_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Find one detector's spans, deriving offsets from the cumulative lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARS)
            context = concat_ws(" ", right(gaps[i], width), left(gaps[i + 1], width))
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                detector.score(matches[i], context).cast("double").alias("score"),
                lit(detector.base).alias("base"),
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(running(lengths), build_span)

    def build_if_matched(matches: Column) -> Column:
        spans = bind(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    may_match = lit(not detector.triggers)
    for trigger in detector.triggers:
        may_match |= text.contains(trigger)
    candidates = bind(
        regexp_extract_all(text, lit(detector.pattern), 0), build_if_matched
    )
    return coalesce(when(may_match, candidates), array().cast(_SPANS_SCHEMA))
