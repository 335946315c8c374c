"""Running aggregates, expiries and the signed changelog of the window totals."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, posexplode, struct, when

from tickloom.operators.cutoff import (
    assign_commits,
    summarise_first_arrivals,
    is_on_time,
    with_closed_at,
)
from tickloom.operators.running import running_count, running_sum, scan_balanced
from tickloom.operators.slicing import needs_slicing
from tickloom.operators.windows import (
    WINDOW_KEY,
    assign_windows,
    tick_totals,
    window_end,
)
from tickloom.settings import DEFAULT_WINDOW_CONFIG, WindowRule
from tickloom.workspace import cut_lineage

RETRACT, ADD, EXPIRE = "retract", "add", "expire"


def filter_accepted_ticks(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return the ticks that pass the cutoff, with `window_start`, `commit_at` and `closed_at`."""
    committed = assign_commits(ticks, config)
    return with_closed_at(committed, "commit_at", config).filter(
        is_on_time("commit_at")
    )


def running_updates(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return each window's totals after every commit that updates it; see `accumulate_totals`."""
    committed = assign_commits(ticks, config)
    per_commit = committed.groupBy(*WINDOW_KEY, "commit_at").agg(*tick_totals())
    increments = with_closed_at(per_commit, "commit_at", config, feed=committed)
    return accumulate_totals(increments.filter(is_on_time("commit_at")))


def accumulate_totals(
    increments: DataFrame, order: tuple[str, ...] = ("commit_at",)
) -> DataFrame:
    """Convert per-commit totals to running totals, adding previous totals and an `is_last` flag.

    The input has one row per window and commit, so hot symbols don't cause skew.
    """
    return increments.withColumns(_running_totals(order))


def to_signed_changelog(updates: DataFrame, is_new: str = "true") -> DataFrame:
    """Expand updates into retraction, addition and expiry records.

    `step` increases with each change to a window. An update that fails the SQL predicate `is_new`
    has already been emitted, and can only produce an expiry.
    """
    candidate_ops, should_emit, columns = _change_expressions(is_new)
    return updates.select("*", candidate_ops).filter(should_emit).select(*columns)


def expired_windows(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return the final totals of every closed window, and the commit that closed it."""
    return (
        filter_accepted_ticks(ticks, config)
        .filter(col("closed_at").isNotNull())
        .groupBy(*WINDOW_KEY, "closed_at")
        .agg(*tick_totals())
        .select(
            *WINDOW_KEY,
            window_end(config.length),
            "price_sum",
            "tick_count",
            "closed_at"
        )
    )


def updates_per_tick(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return window totals after each accepted tick, treating every tick as its own commit."""
    order = ["arrived_at", "tick_id"]
    windowed = assign_windows(ticks, config.length).withColumn("place", struct(*order))
    first_arrivals = cut_lineage(summarise_first_arrivals(windowed, "place", config))
    accepted = with_closed_at(windowed, "place", config, feed=first_arrivals).filter(
        is_on_time("place")
    )
    per_window = assign_windows(first_arrivals, config.length).groupBy("window_start")
    window_sizes = per_window.agg(F.sum("tick_count").alias("size"))
    n_ticks, max_window_size = (
        window_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    # A window's total tick count bounds each symbol's, so skip sampling if no window is oversized.
    may_be_skewed = needs_slicing(ticks.sparkSession, max_window_size, n_ticks)
    return scan_balanced(
        accepted.select(*WINDOW_KEY, *order, "price"),
        keys=["window_start", "symbol"],
        order=order,
        shaped_like=windowed if may_be_skewed else windowed.limit(0),
        row_count=n_ticks,
        price_sum=running_sum("price"),
        tick_count=running_count(),
    ).select("tick_id", *WINDOW_KEY, "price_sum", "tick_count")


# Cached because streaming jobs use these expressions in every micro-batch, and building them takes
# longer than evaluating them.
@cache
def _running_totals(order: tuple[str, ...]) -> dict[str, Column]:
    by_commit = Window.partitionBy("window_start", "symbol").orderBy(*order)
    cumulative_frame = by_commit.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_frame = by_commit.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "price_sum": F.sum("price_sum").over(cumulative_frame),
        "tick_count": F.sum("tick_count").over(cumulative_frame),
        "previous_sum": F.sum("price_sum").over(preceding_frame),
        "previous_count": F.sum("tick_count").over(preceding_frame),
        "is_last": lead("commit_at").over(by_commit).isNull(),
    }


@cache
def _change_expressions(is_new: str) -> tuple[Column, Column, list[Column | str]]:
    op = col("op")
    should_emit = (
        when(op == RETRACT, expr(is_new) & col("previous_count").isNotNull())
        .when(op == ADD, expr(is_new))
        .otherwise(col("is_last") & col("closed_at").isNotNull())
    )

    def override_column(name: str, for_op: str, source_col: str) -> Column:
        return when(op == for_op, col(source_col)).otherwise(col(name)).alias(name)

    columns = [
        *WINDOW_KEY,
        override_column("commit_at", for_op=EXPIRE, source_col="closed_at"),
        "op",
        (op == ADD).alias("is_addition"),
        override_column("price_sum", for_op=RETRACT, source_col="previous_sum"),
        override_column("tick_count", for_op=RETRACT, source_col="previous_count"),
        (col("tick_count") * 3 + col("place")).alias("step"),
    ]
    return (
        posexplode(lit([RETRACT, ADD, EXPIRE])).alias("place", "op"),
        should_emit,
        columns,
    )
