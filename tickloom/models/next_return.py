"""Per-symbol linear regression that forecasts the next second's return from the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from tickloom.operators.prices import log_returns
from tickloom.operators.running import (
    WindowFrame,
    running_count,
    scan_in_blocks,
    time_block,
)
from tickloom.settings import SECOND
from tickloom.workspace import materialize

MIN_TRAINING_EXAMPLES = 10


def fit_next_return(ticks: DataFrame) -> DataFrame:
    """Fit and evaluate a model per symbol, using a chronological 80/20 train/test split.

    Test RMSE is derived from the moments of the test set, so one aggregation does both.
    """
    examples = scan_in_blocks(
        materialize(log_returns(ticks, SECOND, depth=2), "examples"),
        keys=["symbol"],
        order=["window_start"],
        block=time_block("window_start", SECOND),
        place=running_count(),
        total=running_count(WindowFrame.WHOLE),
    )
    is_train = col("place") * 5 <= col("total") * 4
    train_x, train_y = (when(is_train, col(name)) for name in ("return_1", "return_0"))
    test_x, test_y = (when(~is_train, col(name)) for name in ("return_1", "return_0"))
    slope = regr_slope(train_y, train_x)
    intercept = regr_intercept(train_y, train_x)
    return (
        examples.groupBy("symbol")
        .agg(
            count(train_x).alias("train_count"),
            count(test_x).alias("test_count"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            _root_mean_squared_error(test_x, test_y, slope, intercept).alias(
                "test_rmse"
            ),
            sqrt(avg(test_y * test_y)).alias("baseline_rmse"),
            (F.min(train_x) < F.max(train_x)).alias("varies"),
        )
        .filter((col("train_count") >= MIN_TRAINING_EXAMPLES) & col("varies"))
        .drop("varies")
    )


def _root_mean_squared_error(
    x: Column, y: Column, slope: Column, intercept: Column
) -> Column:
    bias = avg(y) - intercept - slope * avg(x)
    variance = var_pop(y) - 2 * slope * covar_pop(x, y) + slope * slope * var_pop(x)
    return sqrt(greatest(variance, lit(0.0)) + bias * bias)
