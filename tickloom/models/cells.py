"""Run iterative thresholding algorithms exactly, in a few scans, using adaptive histograms.

Algorithms such as sigma clipping and one-dimensional k-means only need to know which values lie
below a threshold. Scanning the data on every iteration would take dozens of scans. Instead, Spark
aggregates each group into narrow bins, and all iterations run on the bin statistics. If a threshold
falls inside a bin, Spark splits that bin in another scan and the algorithm is rerun. Once no
threshold falls inside a bin, the result is the same as for the raw values.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log1p, signum, var_pop, when
from pyspark.sql.types import StructType

from tickloom.operators.joins import broadcast_if_small, join_null_safe
from tickloom.workspace import cut_lineage

# Initial bins have a relative width of about 0.2%, so there are under a million across the range
# of doubles, and about ten thousand for delays between minus one second and one minute.
BINS_PER_LOG_UNIT = 512
BINS_PER_SPLIT = 1024
_NEIGHBOURS = 2


class AdaptiveHistogram:
    """One group's bins in ascending order, tracking which need refining for an exact result."""

    def __init__(self, table: pa.Table) -> None:
        self.count, self.mean, self.variance, self.low, self.high = (
            table[name].to_numpy()
            for name in ("count", "mean", "variance", "low", "high")
        )
        self.is_exact = True
        self.near_bound = np.zeros(len(table), bool)

    def share_up_to(self, threshold: float) -> np.ndarray:
        """Return the fraction of each bin's values at or below `threshold`.

        If a bin straddles the threshold, its fraction is interpolated and `is_exact` is cleared.
        """
        fractions = (self.high <= threshold).astype(float)
        straddles = (self.low <= threshold) & (threshold < self.high)
        fractions[straddles] = (threshold - self.low[straddles]) / (
            self.high[straddles] - self.low[straddles]
        )
        self.is_exact &= not straddles.any()
        # The threshold shifts slightly once its bin is split, so split neighbouring bins too.
        index = np.searchsorted(self.high, threshold)
        self.near_bound[max(index - _NEIGHBOURS, 0) : index + _NEIGHBOURS + 1] = True
        self.near_bound |= straddles
        return fractions

    def mean_of(self, fractions: np.ndarray) -> float:
        return np.average(self.mean, weights=fractions * self.count)

    def deviation_of(self, fractions: np.ndarray) -> float:
        squared_deviations = self.variance + (self.mean - self.mean_of(fractions)) ** 2
        return np.sqrt(np.average(squared_deviations, weights=fractions * self.count))


BinLabeller = Callable[[AdaptiveHistogram], tuple[np.ndarray, int]]


def label_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, labeller: BinLabeller
) -> DataFrame:
    """Bin each group's values and add the `label` and `steps` returned by `labeller`.

    Values must be finite. Each bin has their `count`, `mean`, `variance`, `low` and `high`.
    """
    x = col("value")
    initial_bin = floor(signum(x) * log1p(F.abs(x)) * BINS_PER_LOG_UNIT)
    values = df.select(*keys, col(value_col).alias("value")).withColumn(
        "origin", initial_bin
    )
    bins = _summarise_bins(values, keys)
    columns = bins.columns
    schema = StructType(
        [*bins.schema, *StructType.fromDDL("label int, steps int, split boolean")]
    )

    def apply_labeller(group: pa.Table) -> pa.Table:
        return _label_group(group.sort_by("high"), labeller)

    while True:
        labelled = cut_lineage(
            bins.groupBy(*keys).applyInArrow(apply_labeller, schema.toNullable())
        )
        bins_to_split = labelled.filter("split").select(
            *keys, "origin", col("low").alias("start"), col("high").alias("end")
        )
        if bins_to_split.isEmpty():
            return labelled.drop("origin", "split")
        rows_to_rebin = join_null_safe(
            values, broadcast_if_small(bins_to_split), [*keys, "origin"]
        )
        rows_to_rebin = rows_to_rebin.filter(x.between(col("start"), col("end")))
        sub_bin = floor(
            (x - col("start")) / (col("end") - col("start")) * BINS_PER_SPLIT
        )
        refined_bins = _summarise_bins(rows_to_rebin, keys, col("start"), sub_bin)
        bins = labelled.filter(~col("split")).select(*columns).unionByName(refined_bins)


def _summarise_bins(
    values: DataFrame, keys: Sequence[str], *sub_bin_keys: Column
) -> DataFrame:
    low, high = F.min("value"), F.max("value")
    aggregates = {
        "count": count("*"),
        "mean": when(low == high, low).otherwise(avg("value")),
        "variance": var_pop("value"),
        "low": low,
        "high": high,
    }
    bins = values.groupBy(*keys, "origin", *sub_bin_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return bins.select(*keys, "origin", *aggregates)


def _label_group(group: pa.Table, labeller: BinLabeller) -> pa.Table:
    histogram = AdaptiveHistogram(group)
    labels, steps = labeller(histogram)
    needs_split = (
        histogram.near_bound
        & (histogram.low < histogram.high)
        & (not histogram.is_exact)
    )
    return (
        group.append_column("label", pa.array(labels.astype(np.int32)))
        .append_column("steps", pa.array(np.full(len(group), steps, np.int32)))
        .append_column("split", pa.array(needs_split))
    )
