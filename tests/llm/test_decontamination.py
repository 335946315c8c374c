from fractions import Fraction
from random import Random

import pytest
import regex

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_tuples,
)
from tests.llm.documents import create_documents_df, generate_text, with_edge_case_rows
from tickloom.llm import queries
from tickloom.llm.decontamination import (
    find_contamination,
    build_benchmark_index,
    search_candidates,
)

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_pairs(docs, items, threshold):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(text, width):
        return set(zip(*(tokenize(text)[i:] for i in range(width))))

    for doc_id, text in set(docs):
        doc_shingles = {width: build_shingles(text, width) for width in range(6)}
        for item_id, item_text in set(items):
            width = min(len(tokenize(item_text)), 5)
            item_shingles = build_shingles(item_text, width)
            if (
                item_shingles
                and (
                    containment := Fraction(
                        len(item_shingles & doc_shingles[width]), len(item_shingles)
                    )
                )
                >= threshold
            ):
                yield {
                    "doc_id": doc_id,
                    "item_id": item_id,
                    "containment": float(containment),
                }


@pytest.mark.parametrize(("threshold", "lookup_bytes"), [("0.8", 2**20), ("0.5", 0)])
def test_finds_all_items_meeting_containment_threshold(
    spark, monkeypatch, threshold, lookup_bytes
):
    monkeypatch.setattr("tickloom.llm.corpus.LOOKUP_BYTES", lookup_bytes)
    rng = Random(0)
    items = [
        (n, generate_text(f"item {n}", size))
        for n, size in enumerate([5, 6, 9, 14, 21, 37, 70, 300])
    ]
    texts = []
    for n in range(160):
        words = items[n % len(items)][1].split()
        excerpt = words[: round(len(words) * rng.choice((1, 1, 0.9, 0.86, 0.8, 0.6)))]
        if n % 5 == 4:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        texts.append(
            f"{generate_text(n, rng.choice((0, 30, 900)))} {', '.join(excerpt).upper()} {generate_text(-n, n % 3)}"
        )
    items += [
        items[3],
        (None, items[2][1]),
        (20, None),
        (21, "?!"),
        (22, "Line line"),
        (23, "one"),
    ]
    items += [
        (24, generate_text("no id", 40)),
        (25, " ".join(generate_text("long", 30_000).split()[-20:])),
    ]
    texts, ids = with_edge_case_rows(texts)
    expected = list(compute_expected_pairs(zip(ids, texts), items, Fraction(threshold)))
    assert {22, 23, 24, 25} < {pair["item_id"] for pair in expected}
    assert any(pair["containment"] == float(threshold) for pair in expected)
    docs = create_documents_df(spark, texts, ids)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    matches_df = find_contamination(
        docs, benchmark_df, min_containment=float(threshold)
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "containment"), expected)


def test_common_phrase_does_not_generate_candidates(spark, capsys):
    phrase = "which of the following is true"
    benchmark_df = spark.createDataFrame(
        [(n, f"{phrase} {generate_text(n, 30)}") for n in range(40)], ITEM_SCHEMA
    )
    docs = create_documents_df(
        spark, [f"{phrase} {generate_text(n, 30)}" for n in (7, 100, 101)]
    )
    candidates_df = search_candidates(docs, build_benchmark_index(benchmark_df, 5, 0.8))
    assert collect_sorted_tuples(candidates_df, "doc.doc_id", "item.item_id") == [
        (0, 7)
    ]
    candidates_df.explain()
    assert not regex.search(
        "Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_contamination_matches_reference_sql_on_recorded_data(spark, recorded_dir):
    matches = queries.benchmark_contamination(spark, recorded_dir).toArrow()
    assert len(matches) > 10
    assert_matches_sql(matches, connect(recorded_dir), queries.BENCHMARK_LEAKS_SQL)


def test_empty_inputs_return_no_contamination(spark):
    benchmark_df = spark.createDataFrame([(1, generate_text(0, 20))], ITEM_SCHEMA)
    assert find_contamination(create_documents_df(spark, []), benchmark_df).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [generate_text(0, 20)]), benchmark_df.limit(0)
    ).isEmpty()
