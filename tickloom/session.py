"""Spark session setup tuned for these jobs. None of the settings affect results."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming job reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_CONFIG_LOCK = RLock()


def build_session(
    name: str = "tickloom",
    local_cores: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, locally on `local_cores` cores or else on the spark-submit master."""
    builder = SparkSession.builder.appName(name).config(map=SPARK_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=extra or {}).getOrCreate()


@contextmanager
def settings_for_now(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _CONFIG_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in overrides}
        try:
            _apply(spark, overrides)
            yield
        finally:
            _apply(spark, previous_settings)


def _apply(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
