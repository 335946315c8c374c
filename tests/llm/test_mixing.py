import re
from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql.functions import col, lit

from tests.brute_force import group_rows
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.documents import create_documents_df, with_edge_case_rows
from tickloom.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources, permute

SMALL_MIX_SETTINGS = MixSettings(block_words=16, shard_blocks=32)
SOURCES = ["hot", "hot", "hot", "", "Z", "a", "\uffff", "😀", None]


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{i}" for i in range(n_words))


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name in uncapped_weights
            if uncapped_weights[name] * rate > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * rate for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [make_numbered_words(n, n * 37 % 150) for n in range(270)]
    return create_documents_df(spark, texts, sources=SOURCES * 30)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), SMALL_MIX_SETTINGS)


def test_sources_meet_targets_within_two_epochs(spark):
    texts, ids = with_edge_case_rows(
        [make_numbered_words(n, 400 * n) for n in range(1, 19)]
    )
    sources = [
        SOURCES[i % len(SOURCES)] if text else "wordless"
        for i, text in enumerate(texts)
    ]
    docs = create_documents_df(spark, texts, ids, sources=sources)
    usage = collect_rows(
        mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2))).usage()
    )
    word_counts = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in usage) == Counter(
        zip(ids, sources, word_counts)
    )
    by_source = {name: rows for (name,), rows in group_rows(usage, "source").items()}
    totals = {
        name: sum(row["size"] for row in rows) for name, rows in by_source.items()
    }
    targets = compute_expected_targets(totals)
    assert 1 < sum(targets[name] == 2 * totals[name] for name in totals) < len(totals)
    for name, rows in by_source.items():
        assert abs(sum(row["taken"] for row in rows) - targets[name]) <= 0.5
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                totals[name],
                pytest.approx(targets[name]),
            )
            assert 0 <= row["taken"] <= 2 * row["size"]


def test_block_contents_match_reported_usage(mix):
    blocks = collect_rows(mix.blocks())
    word_counts = Counter(word for block in blocks for word in block["text"].split())
    sampled_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert sampled_per_doc == +Counter(
        dict(collect_sorted_tuples(mix.usage(), "doc_id", "taken"))
    )
    assert max(word_counts.values()) == 2
    for block in blocks:
        doc_ids = [int(word.partition(":")[0]) for word in block["text"].split()]
        assert (len(doc_ids), list(dict.fromkeys(doc_ids))) == (
            block["n_words"],
            block["doc_ids"],
        )
    assert sum(
        block["n_words"] != SMALL_MIX_SETTINGS.block_words for block in blocks
    ) <= 2 * len(set(SOURCES))
    for rows in group_rows(blocks, "shard").values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_source_counts_per_shard_follow_multinomial_distribution(mix):
    slots = collect_rows(mix.slots.select("shard", "origin.source"))
    hot_fraction = mean(slot["source"] == "hot" for slot in slots)
    counts = Counter(slot["shard"] for slot in slots if slot["source"] == "hot")
    leading_counts = [
        counts[shard]
        for shard in range(len(slots) // SMALL_MIX_SETTINGS.shard_blocks * 3 // 4)
    ]
    assert mean(leading_counts) == pytest.approx(
        SMALL_MIX_SETTINGS.shard_blocks * hot_fraction, rel=0.15
    )
    assert variance(leading_counts) == pytest.approx(
        SMALL_MIX_SETTINGS.shard_blocks * hot_fraction * (1 - hot_fraction), rel=0.6
    )


def test_output_is_independent_of_partitioning(docs, mix, capsys):
    repartitioned_df = docs.repartition(7)
    blocks_df = mix_sources(
        repartitioned_df,
        assign_cyclic_weights(repartitioned_df, (3, 1, 2)),
        SMALL_MIX_SETTINGS,
    ).blocks()
    assert_same_rows(blocks_df, mix.blocks())
    blocks_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_sources_without_weights_are_not_sampled(spark):
    docs = create_documents_df(spark, ["a b c", "d e", "f"], sources=["x", "y", "z"])
    weights_df = spark.createDataFrame(
        [("x", 0.5), ("y", None)], "source string, weight double"
    )
    assert collect_sorted_tuples(
        mix_sources(docs, weights_df).usage(), "doc_id", "taken"
    ) == [
        (0, 6),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_different_keys_produce_different_permutations(spark, size):
    permuted_cols = (permute(col("id"), lit(size), lit(key)).alias(key) for key in "ab")
    permutation_a, permutation_b = zip(
        *collect_sorted_tuples(spark.range(size).select(*permuted_cols))
    )
    assert list(permutation_a) == sorted(permutation_b) == list(range(size))
    assert sum(a == b for a, b in zip(permutation_a, permutation_b)) < 8


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_no_blocks(spark, texts):
    docs = create_documents_df(spark, texts)
    mix = mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert collect_sorted_tuples(mix.usage(), "size", "target", "taken") == [
        (0, 0, 0)
    ] * len(texts)
    assert mix.blocks().isEmpty()
