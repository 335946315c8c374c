"""Test that task count scales with input while partition size stays bounded, on synthetic feeds."""

import math
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.compare import assert_matches_sql, collect_rows
from tickloom.jobs.live_benchmark import measure_live_latency
from tickloom.operators.audit import audit_tick_quality
from tickloom.operators.messages import pack_ticks
from tickloom.operators.running import running_count, scan_balanced
from tickloom.plans.prices import TICK_QUALITY_REPORT_SQL
from tickloom.settings import SECOND
from tickloom.sources import brokers
from tickloom.sources.parquet_files import read_parquet_files

ROWS_PER_TASK = 1000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        "tickloom.operators.slicing.ROWS_PER_TASK", ROWS_PER_TASK, raising=False
    )


def feed(spark, num_ticks):
    """Generate one tick per millisecond, skewed so that one symbol has a third of the rows."""
    return spark.range(num_ticks).selectExpr(
        "id AS tick_id",
        "string(if(id % 3 = 0, 0, id % 500)) AS symbol",
        "timestamp_millis(id) AS ts",
        "double(1 + id % 7) AS price",
        "timestamp_millis(id) AS arrived_at",
    )


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("keys", [[], ["symbol"], ["ts"]])
def test_large_scan_scales_beyond_session_partition_count(spark, small_tasks, keys):
    numbered_df = scan_balanced(
        feed(spark, 30_000), keys, ["tick_id"], place=running_count()
    )
    assert get_max_partition_size(numbered_df) <= 4 * ROWS_PER_TASK


def test_pack_ticks_bounds_partition_size_for_large_feed(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.messages.MESSAGES_PER_BUNDLE", 10)
    assert (
        10 * get_max_partition_size(pack_ticks(feed(spark, 30_000), size=10))
        <= 4 * ROWS_PER_TASK
    )


def test_audit_scales_shuffle_partitions_with_input_size(spark, small_tasks, capsys):
    audit_tick_quality(feed(spark, 30_000)).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\),", capsys.readouterr().out
    )
    assert [
        int(num_partitions) for keys, num_partitions in shuffles if "price" in keys
    ] == [30]


def test_duplicates_are_counted_across_slices_and_tasks(spark, small_tasks):
    prices = lit([0.0, -0.0, math.nan, math.inf, -1.0, 2.5, None])
    ticks_df = feed(spark, 30_000).withColumns(
        {
            "ts": expr("timestamp_seconds(nullif(tick_id % 11, 3))"),
            "price": prices[(col("tick_id") % 7).cast("int")],
        }
    )
    connection = duckdb.connect()
    connection.register("ticks", ticks_df.toArrow())
    assert_matches_sql(
        audit_tick_quality(ticks_df), connection, TICK_QUALITY_REPORT_SQL
    )


def test_ordered_read_preserves_file_partitioning_and_order(spark, folder):
    numbers_df = spark.range(24)
    numbers_df.selectExpr("id", "id div 2 AS pair").write.parquet(
        (folder / "numbers").path, partitionBy="pair"
    )
    files_df = spark.read.parquet((folder / "numbers").path).selectExpr(
        "pair", "substring_index(_metadata.file_path, '/', -2) AS file_path"
    )
    manifest_df = files_df.distinct().repartitionById(2, col("pair") % 2)
    manifest_df = manifest_df.sortWithinPartitions(desc("pair"))
    manifest_df = manifest_df.withColumn(
        "partition_values", lit(None).cast("map<string, string>")
    )
    actual_df = read_parquet_files(
        folder / "numbers", manifest_df, numbers_df.schema, in_order=True
    )
    assert [
        [row.id for row in partition] for partition in actual_df.rdd.glom().collect()
    ] == [
        [2 * pair + n for pair in range(max_pair, -1, -2) for n in (0, 1)]
        for max_pair in (10, 11)
    ]


def test_producer_replays_in_order_without_sorting_or_caching_payloads(
    spark, folder, monkeypatch, capsys
):
    original_publish_paced = brokers._FileBackedKafkaTopic.publish_paced
    due_times_by_partition = defaultdict(list)

    def spy_publish_paced(topic, messages, *args):
        original_publish_paced(topic, messages, *args)
        messages.explain("cost")
        for partition_id, due_ms in messages.select(
            spark_partition_id(), "due_ms"
        ).collect():
            due_times_by_partition[partition_id].append(due_ms)

    monkeypatch.setattr(
        brokers._FileBackedKafkaTopic, "publish_paced", spy_publish_paced
    )
    broker = brokers.Broker(spark, "kafka", folder=folder / "broker")
    (row,) = collect_rows(
        measure_live_latency(feed(spark, 3000), [broker], folder, SECOND)
    )
    assert row["fed_ticks"] == row["received_ticks"] == 3000
    assert sum(map(len, due_times_by_partition.values())) == 300
    assert all(times == sorted(times) for times in due_times_by_partition.values())
    plan = capsys.readouterr().out.partition("== Physical Plan ==")[0].splitlines()
    sort_or_cache_nodes = [
        node for node in plan if "Sort [" in node or "InMemoryRelation" in node
    ]
    assert sort_or_cache_nodes and not any(
        "payload" in node for node in plan[plan.index(sort_or_cache_nodes[0]) :]
    )
