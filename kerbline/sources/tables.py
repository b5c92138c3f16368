"""Readers for the input tables in a data directory.

Each table is a Parquet file or directory named ``TABLE.parquet`` or ``TABLE``. The event table and
the log may also be the ones maintained by the ingest job and the publisher.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.files import Folder
from kerbline.schemas import INPUT_TABLE_SCHEMAS, LOG_ORDER
from kerbline.session import get_parallelism
from kerbline.storage.event_table import EventTable


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve the path of a table in a data directory."""
    table_dir = Folder(spark, data_dir) / table_name
    return table_dir.path if table_dir.exists() else f"{table_dir.path}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its schema from :data:`kerbline.schemas.INPUT_TABLE_SCHEMAS`."""
    path = table_path(spark, data_dir, table_name)
    schema = INPUT_TABLE_SCHEMAS[table_name]
    if (
        table_name == "slot_events"
        and (event_table := EventTable(spark, path)).exists()
    ):
        return event_table.read()
    # Read the log recursively: its files may be at the top level or in published segments.
    df = spark.read.schema(schema).parquet(
        path, recursiveFileLookup=table_name == "event_log"
    )
    return df.select(*schema.names)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, repartitioning if needed to parallelize payload parsing."""
    return repartition_across_cores(read_table(spark, data_dir, "event_log"), LOG_ORDER)


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending outgoing signals, repartitioning if needed to parallelize encoding."""
    return repartition_across_cores(
        read_table(spark, data_dir, "outgoing_signals"), ["signal_id"]
    )


def repartition_across_cores(
    df: DataFrame, key: Sequence[str], scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by a unique key if the input splits would leave most cores idle.

    Parsing or serializing JSON costs several times as much as shuffling a row. Large tables have
    enough splits and are never shuffled. For a stream, pass a batch ``scan_df`` of the same files.
    """
    parallelism = get_parallelism(df.sparkSession)
    split_count = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df.repartition(parallelism, *key) if 2 * split_count < parallelism else df
