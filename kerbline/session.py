"""Spark session builder and accessors for the configs that jobs read from any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

ROWS_PER_SPLIT_CONF = "spark.kerbline.pieceRows"
BROADCAST_BYTES_CONF = "spark.kerbline.broadcastBytes"
REPLAY_BATCHES_CONF = "spark.kerbline.replayDeliveries"
IDS_PER_BUCKET_CONF = "spark.kerbline.idsPerBucket"

_MIN_DYNAMIC_ALLOCATION_CORES = 200
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"

# Fixed at session startup. Call-site capture triples the time it takes to build a plan.
_STATIC_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless the deployment sets them. They affect performance and display, never results.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    _PARQUET_CODEC_CONF: "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "kerbline",
    master: str | None = None,
    configs: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for these jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STATIC_SETTINGS | dict(configs or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    _set_missing_configs(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``defaults`` that are not already set on the session."""
    applied_keys = _set_missing_configs(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def create_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that uses the project's Parquet codec, unless the session overrides it.

    Spark's default codec does not reduce the size of random ids.
    """
    return df.write.options(
        compression=df.sparkSession.conf.get(
            _PARQUET_CODEC_CONF, _SQL_DEFAULTS[_PARQUET_CODEC_CONF]
        )
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count. With dynamic allocation, there may be no executors yet."""
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        _MIN_DYNAMIC_ALLOCATION_CORES if dynamic_allocation else 1,
    )


def get_max_rows_per_split(spark: SparkSession) -> int:
    """Return the maximum number of rows of a hot key that one task should process."""
    return int(spark.conf.get(ROWS_PER_SPLIT_CONF, "2000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which one side of a join is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def get_replay_batch_count(spark: SparkSession) -> int:
    """Return the number of batches used to replay a recorded table to a streaming job."""
    return int(spark.conf.get(REPLAY_BATCHES_CONF, "2"))


def get_ids_per_bucket(spark: SparkSession) -> int:
    """Return the target index bucket size: the number of ids scanned to look up one id."""
    return int(spark.conf.get(IDS_PER_BUCKET_CONF, "250000"))


def _set_missing_configs(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
