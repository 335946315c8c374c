"""End-to-end tests for the corpus pipeline. The email address in these documents is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.documents import (
    SCHEMA,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tickloom.llm.__main__ import main
from tickloom.workspace import materialize

BENCHMARK_ITEM = generate_text("item", 25)


@pytest.fixture
def tables(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, tables):
    low_quality = " | ".join(generate_text("junk", 80).split())
    near_duplicate = generate_text(1, 2000) + " indeed"
    contaminated = f"{generate_text('leak', 300)} {BENCHMARK_ITEM}"
    pii_text = f"{generate_text('private', 90)} kim@mail.example"
    case_texts = [
        generate_text(0, 100),
        generate_text(1, 2000),
        low_quality,
        near_duplicate,
        contaminated,
        pii_text,
    ]
    texts, ids = with_edge_case_rows(
        case_texts + [generate_text(n, 100) for n in range(6, 30)]
    )
    docs = create_documents_df(
        spark, texts, ids, sources=[("a", "b", None)[n % 3] for n in range(len(ids))]
    )
    columns, results = docs.columns, []
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage_fn(spark, docs, str(tables)), name)
        results.append(collect_rows(docs))

    *filtered, blocks = results
    ids_per_stage = [
        sorted(-1 if row["doc_id"] is None else row["doc_id"] for row in rows)
        for rows in filtered
    ]
    clean_ids = [*range(5, 30), 38]
    assert ids_per_stage == [
        [-1, 0, 0, 1, 3, 4, *clean_ids],
        [-1, 0, 1, 4, *clean_ids],
        *[[-1, 0, 1, *clean_ids]] * 2,
    ]
    expected = dict(zip(ids, texts)) | {
        5: pii_text.replace("kim@mail.example", "[EMAIL]")
    }
    for row in filtered[-1]:
        assert (row["text"], row["n_chars"]) == (
            expected[row["doc_id"]],
            len(row["text"]),
        )
    n_words = sum(len(row["text"].split()) for row in filtered[-1])
    n_mixed_words = sum(len(block["text"].split()) for block in blocks)
    assert n_mixed_words == pytest.approx(1.5 * n_words, abs=2)
    assert not any(
        "@" in block["text"] or {2, 3, 4} & set(block["doc_ids"]) for block in blocks
    )


def test_empty_corpus_produces_empty_mix(spark, tables):
    pq.write_table(SCHEMA.empty_table(), tables / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tables)).isEmpty()


def test_cli_runs_query(spark, tables):
    table = pa.Table.from_pylist([{"doc_id": 1, "text": "to kim@mail.example"}], SCHEMA)
    pq.write_table(table, tables / "documents.parquet")
    main(["personal_data_report", str(tables), str(tables / "out")])
    assert pq.read_table(tables / "out")["spans"].to_pylist() == ["email:3:19"]
