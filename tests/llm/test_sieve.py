"""Tests for the Bloom filter used to prefilter join input."""

from tests.compare import collect_sorted_tuples
from tickloom.llm import sieve


def create_hashes_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("id", "xxhash64(id) AS value")


def test_no_false_negatives_and_few_false_positives(spark):
    filtered_df = sieve.apply_bloom_filter(
        create_hashes_df(spark, -100_000, 100_000),
        create_hashes_df(spark, 3_000_000),
        "value",
    )
    (_, true_positives), (_, false_positives) = collect_sorted_tuples(
        filtered_df.groupBy(filtered_df["id"] < 0).count()
    )
    assert true_positives == 100_000 and false_positives < 2500


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "ADDRESS_BITS", 2)
    assert (
        sieve.apply_bloom_filter(
            create_hashes_df(spark, 5000), create_hashes_df(spark, 5000), "value"
        ).count()
        == 5000
    )


def test_handles_nulls_duplicates_and_empty_filter(spark):
    df = spark.createDataFrame([(None,), (-1,), (-1,), (-(2**63),)], "value long")
    assert sorted(collect_sorted_tuples(sieve.apply_bloom_filter(df, df, "value"))) == [
        (-(2**63),),
        (-1,),
        (-1,),
    ]
    assert sieve.apply_bloom_filter(df, df.limit(0), "value").isEmpty()
