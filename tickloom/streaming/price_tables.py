"""Price tables updated incrementally from a tick stream, with no limit on lateness.

Without a cutoff, Spark's state store could never evict a key, so the stored table serves as the
state. Each micro-batch is reduced to partial aggregates, which are merged into the matching rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tickloom.folders import Location
from tickloom.functions.time import time_bucket_start
from tickloom.operators.prices import filter_valid_ticks
from tickloom.operators.windows import merged_totals
from tickloom.settings import MINUTE
from tickloom.sources.stored_table import StoredTable
from tickloom.streaming.runtime import Job, Run

_QUOTE_TYPE = "struct<ts timestamp, tick_id bigint, price double>"


class LatestPrices:
    """Latest tick by event time, and total tick count, per symbol."""

    def __init__(self, root: Location) -> None:
        schema = "symbol string, tick_id bigint, ts timestamp, price double, tick_count bigint"
        self._table = StoredTable(root, schema)

    def follow(self, ticks: DataFrame, run_config: Run) -> Job:
        updates_df = filter_valid_ticks(ticks).withColumn("tick_count", lit(1))
        return run_config.each_batch(
            updates_df, lambda df, batch: self._table.fold(df, _latest, batch)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class Bars:
    """Open, high, low, close and mean price per symbol and period of `length`."""

    def __init__(self, root: Location, length: timedelta = MINUTE) -> None:
        schema = (
            f"symbol string, bar_start timestamp, opening {_QUOTE_TYPE}, closing {_QUOTE_TYPE}, "
            "high_price double, low_price double, price_sum double, tick_count bigint"
        )
        self._table = StoredTable(root, schema, time_column="bar_start")
        self._length = length

    def follow(self, ticks: DataFrame, run_config: Run) -> Job:
        quote = struct("ts", "tick_id", "price")
        updates_df = filter_valid_ticks(ticks).select(
            "symbol",
            time_bucket_start("ts", self._length).alias("bar_start"),
            *(quote.alias(name) for name in ("opening", "closing")),
            *(
                col("price").alias(name)
                for name in ("high_price", "low_price", "price_sum")
            ),
            lit(1).alias("tick_count"),
        )
        return run_config.each_batch(
            updates_df,
            lambda df, batch: self._table.fold(df, _merge_partial_bars, batch),
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "symbol",
            "bar_start",
            col("opening.price").alias("open_price"),
            "high_price",
            "low_price",
            col("closing.price").alias("close_price"),
            (col("price_sum") / col("tick_count")).alias("mean_price"),
            "tick_count",
        )


def _latest(quotes: DataFrame) -> DataFrame:
    latest = F.max(struct("ts", "tick_id", "price")).alias("latest")
    aggregated_df = quotes.groupBy("symbol").agg(
        latest, F.sum("tick_count").alias("tick_count")
    )
    return aggregated_df.select("symbol", "latest.*", "tick_count")


def _merge_partial_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "bar_start").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *merged_totals(),
    )
