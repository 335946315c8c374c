"""End-to-end tests that chain CLI commands against a file-backed broker."""

from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.odd_tables import TICK_LAKE_HEADER, timestamp_at, write_tables
from tickloom.cli import main
from tickloom.plans.catalog import all_queries
from tickloom.sources.brokers import Broker
from tickloom.sources.stored_table import read_table


def test_pipeline_saves_windows_and_reports_latency(spark, odd_dir, folder, capsys):
    broker_args = ["redis", "--stand-in", f"{folder.path}/broker"]
    job_args = [*broker_args, "--folder", folder.path, "--once"]
    main(["publish", *broker_args, "--ticks", f"{odd_dir}/ticks.parquet"])
    # One commit interval spans the whole input, so even delayed ticks are not dropped as late.
    main(["aggregate", *job_args, "--commit", "1e10"])
    for command in ("save-aggregates", "log-latency"):
        main([command, *job_args])
    expected = brute.compute_window_totals(brute.read_table_rows(odd_dir, "ticks"))
    assert_same_rows(read_table(folder / "windows").drop("outcome"), expected)
    main(["analyse", f"{folder.path}/log", "--folder", f"{folder.path}/study"])
    assert "number_value" in capsys.readouterr().out


def test_validates_archives_monitors_and_republishes_topic(spark, tmp_path, folder):
    ticks = [
        (n, "AB"[n % 2], timestamp_at(n / 10), 1.0, timestamp_at(n / 10))
        for n in range(40)
    ]
    data_dir = write_tables(tmp_path / "tables", ticks=ticks)
    broker_args = ["kafka", "--stand-in", f"{folder.path}/broker"]
    job_args = [*broker_args, "--folder", folder.path]
    main(["round-trip", *job_args, "--ticks", f"{data_dir}/ticks.parquet"])
    main(["validate", *job_args, "--strict"])
    main(["history", *job_args, "--window", "2"])
    for command in ("archive-ticks", "monitor", "save-aggregates"):
        main([command, *job_args, "--once"])
    main(["republish", "redis", *broker_args[1:], f"{folder.path}/windows"])
    assert read_table(folder / "verdicts").count() == 4
    assert read_table(folder / "aggregates").count() == 4
    assert spark.read.parquet(f"{folder.path}/ticks").count() == 40
    assert spark.read.parquet(f"{folder.path}/broker/redis/aggregate").count() == 8


def test_summarises_plain_log_files_and_delta_tables(spark, tmp_path, folder, capsys):
    (tmp_path / "run.ndjson").write_text('{"delay": 150}\n{"delay": 10000}\n')
    main(
        [
            "analyse",
            f"{tmp_path}/run.ndjson",
            "--plain",
            "kafka",
            "--folder",
            folder.path,
        ]
    )
    assert collect_sorted_tuples(
        read_table(folder / "slow_updates"), "broker", "delay"
    ) == [("kafka", 150)]
    (tmp_path / "lake/_delta_log").mkdir(parents=True)
    (tmp_path / f"lake/_delta_log/{0:020d}.json").write_text(TICK_LAKE_HEADER)
    main(["profile", f"{tmp_path}/lake"])
    assert "time_value" in capsys.readouterr().out


def test_benchmark_replays_days_concurrently_at_recorded_rate(spark, tmp_path):
    seconds = [n / 50 for n in range(100)] + [86400 + n / 50 for n in range(50)]
    ticks = [
        (n, "AB"[n % 2], timestamp_at(s), 1.0, timestamp_at(s))
        for n, s in enumerate(seconds)
    ]
    data_dir = write_tables(tmp_path, ticks=ticks)
    result_path = f"{tmp_path}/result"
    job_args = [
        "--stand-in",
        f"{tmp_path}/broker",
        "--folder",
        f"{tmp_path}/run",
        "--stretch",
        "2",
    ]
    main(
        [
            "--save",
            result_path,
            "benchmark",
            "kafka",
            *job_args,
            "--ticks",
            f"{data_dir}/ticks.parquet",
        ]
    )
    (row,) = collect_rows(spark.read.parquet(result_path))
    assert (row["fed_ticks"], row["received_ticks"], row["received_windows"]) == (
        150,
        150,
        6,
    )
    assert row["ticks_per_second"] == 75
    assert -1000 < row["p50_delay"] <= row["p99_delay"] < 120_000


def test_emits_last_closed_windows_at_end_of_topic(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "tables",
        ticks=[
            (0, "a", timestamp_at(0), 1.0, timestamp_at(0)),
            (1, "b", timestamp_at(20), 1.0, timestamp_at(20)),
        ],
    )
    broker_args = ["kafka", "--stand-in", folder.path]
    main(["publish", *broker_args, "--ticks", f"{data_dir}/ticks.parquet"])
    main(
        [
            "aggregate",
            *broker_args,
            "--folder",
            folder.path,
            "--once",
            "--emit",
            "final",
            "--whole-commits",
        ]
    )
    published_df = Broker(spark, "kafka", folder=folder).topic("aggregate").history()
    assert [
        row["symbol"] for row in brute.aggregates_in(collect_rows(published_df))
    ] == ["a"]


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())
