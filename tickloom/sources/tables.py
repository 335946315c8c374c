"""Schemas and readers for recorded tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    "ticks": "tick_id bigint, symbol string, ts timestamp, price double, arrived_at timestamp",
    "tick_messages": (
        "message_id bigint, partition_id bigint, offset_no bigint, arrived_at timestamp, "
        "payload binary"
    ),
    "channel_frames": (
        "frame_id bigint, frame_type string, channel_name string, arrived_at timestamp, "
        "payload binary"
    ),
    "aggregate_messages": (
        "message_id bigint, run_id bigint, broker string, received_at timestamp, payload binary"
    ),
    "saved_windows": (
        "symbol string, window_start timestamp, window_end timestamp, price_sum double, "
        "tick_count bigint"
    ),
    "latency_lines": "line_id bigint, run_id bigint, broker string, line_text string",
    "latency_records": (
        "run_id bigint, broker string, symbol string, delay double, window_end timestamp, "
        "price_sum double, tick_count double"
    ),
    "lake_commits": "version_no bigint, committed_at timestamp, header_json string",
    "lake_actions": "action_id bigint, version_no bigint, action_json string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).filter(lit(False))
