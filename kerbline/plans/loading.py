"""Event table loading: table setup, log ingestion and manual inserts."""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import job_clock
from kerbline.operators.joins import join_lookup, measure
from kerbline.operators.validation import (
    accepted,
    validate_fields,
    validate_records,
    deduplicate_records,
    reject_nul_characters,
    rejected,
    verdicts,
)
from kerbline.parallel import run_concurrently
from kerbline.schemas import EVENT_VALUES_SCHEMA, LOG_ORDER, MAX_FIELD_LENGTHS
from kerbline.scratch import (
    cached,
    preserve_cached_partitioning,
    materialize,
    scratch_path,
)
from kerbline.sources.tables import read_log, read_table
from kerbline.storage.database import Database, DatabaseEventTable
from kerbline.storage.event_table import EventStore, EventTable
from kerbline.storage.keyed import KeyedTable, quarantine_table

# The seed row inserted during table setup.
SEED_EVENT = {
    "event_id": "11111111-1111-1111-1111-111111111111",
    "slot_id": "T1",
    "lot_id": "LOT_1",
    "event_type": "ENTRY",
}


def set_up_table(
    spark: SparkSession, table: EventStore, clock: datetime | None = None
) -> None:
    """Create the event table and insert the seed row. This is idempotent."""
    now = job_clock(clock)
    seed_cols = [F.lit(value).alias(name) for name, value in SEED_EVENT.items()]
    seed_df = spark.range(1, numPartitions=1).select(
        *seed_cols, now.alias("event_time"), now.alias("created_at")
    )
    table.create()
    table.insert_absent(seed_df)


def load_records(
    records: DataFrame,
    table: EventStore,
    quarantine: KeyedTable,
    clock: datetime | None = None,
) -> None:
    """Insert the first valid record for each new id, and quarantine the invalid records.

    Runs the full ingest for one batch of log records, either a micro-batch or the entire log.
    Loading is idempotent. Write failures are raised and never treated as bad data.
    """
    spark = records.sparkSession
    with cached(verdicts(records, allow_nul=table.stores_nul)) as validated:
        # Measuring also populates the cache, so that the two writes do not both parse the records.
        batch_size = measure(validated.select("event_id"))
        if not batch_size.rows:
            return
        events = deduplicate_records(accepted(validated)).withColumn(
            "created_at", job_clock(clock)
        )
        # If the batch is too large to broadcast, keep it partitioned by id and shuffle stored ids.
        with (
            nullcontext()
            if batch_size.fits_broadcast
            else preserve_cached_partitioning(spark)
        ):
            run_concurrently(
                spark,
                lambda: table.insert_absent(events),
                lambda: quarantine.insert_absent(rejected(validated)),
            )


def insert_rows(
    rows: DataFrame, table: EventStore, clock: datetime | None = None
) -> DataFrame:
    """Insert manual rows as if sequentially in ``row_no`` order, and return each row's outcome.

    ``outcome`` is the violated constraint, ``already_stored``, ``duplicate`` of an earlier row, or
    ``inserted``. Inserted rows include their stored values and a ``defaulted`` flag, which is true
    if ``created_at`` defaulted to the insert time.
    """
    raw_fields = F.struct(
        "event_id", *MAX_FIELD_LENGTHS, F.col("event_time").alias("timestamp")
    )
    validated = validate_fields(rows.withColumn("sent", raw_fields)).drop("sent")
    validated = validated if table.stores_nul else reject_nul_characters(validated)
    valid = validated.where(F.col("reason").isNull())
    first_row_per_id = valid.groupBy("event_id").agg(
        F.min("row_no").alias("claimed_by")
    )
    with cached(first_row_per_id):
        new_ids = materialize(table.absent(first_row_per_id))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("claimed_by").isNull(), "already_stored")
        .when(F.col("claimed_by") != F.col("row_no"), "duplicate")
        .otherwise("inserted")
    )
    results = materialize(
        join_lookup(validated, new_ids, ["event_id"]).withColumn("outcome", outcome)
    )

    is_inserted = F.col("outcome") == "inserted"
    created_at = F.coalesce("created_at", job_clock(clock))
    table.append(results.where(is_inserted).withColumn("created_at", created_at))
    return results.select(
        "row_no",
        "outcome",
        *[
            F.when(is_inserted, F.col(name)).alias(name)
            for name in EVENT_VALUES_SCHEMA.names
        ],
        F.when(is_inserted, F.col("created_at").isNull()).alias("defaulted"),
    )


def get_events_with_lineage(table: EventTable) -> DataFrame:
    """Return the table's new events with the log partition and offset of each source record."""
    return table.read_new().select(*EVENT_VALUES_SCHEMA.names, *LOG_ORDER)


def copy_to_scratch_table(spark: SparkSession, data_dir: str) -> str:
    """Copy ``slot_events`` from ``data_dir`` to a scratch event table, and return its path."""
    path = scratch_path(spark, "events")
    EventTable(spark, path).create(history=read_table(spark, data_dir, "slot_events"))
    return path


def copy_to_database(
    spark: SparkSession, data_dir: str, database: Database | None
) -> DatabaseEventTable:
    """Load ``slot_events`` from ``data_dir`` into a relational database (embedded by default)."""
    table = DatabaseEventTable(spark, database or Database.embedded(spark))
    truncated = {
        name: F.substring(name, 1, limit) for name, limit in MAX_FIELD_LENGTHS.items()
    }
    table.create()
    table.insert_absent(
        read_table(spark, data_dir, "slot_events").withColumns(truncated)
    )
    return table


def event_table_setup(
    spark: SparkSession, data_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Set up a new event table, load the history, rerun the setup, and return the table."""
    table = EventTable(spark, scratch_path(spark, "events"))
    set_up_table(spark, table, clock)
    table.insert_absent(read_table(spark, data_dir, "slot_events"))
    set_up_table(spark, table, clock)
    return table.read()


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event table from the whole log, keeping each id's first valid record."""
    table = EventTable(spark, scratch_path(spark, "events"))
    table.create()
    quarantine = quarantine_table(spark, scratch_path(spark, "quarantine"))
    load_records(read_log(spark, data_dir), table, quarantine)
    return get_events_with_lineage(table)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every log record that fails validation, and return the quarantined records."""
    quarantine = quarantine_table(spark, scratch_path(spark, "quarantine"))
    quarantine.insert_absent(rejected(validate_records(read_log(spark, data_dir))))
    return quarantine.read().drop("log_date")


def direct_insert(
    spark: SparkSession, data_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Insert ``manual_rows`` into a copy of the event table and return each row's outcome."""
    table = EventTable(spark, copy_to_scratch_table(spark, data_dir))
    return insert_rows(read_table(spark, data_dir, "manual_rows"), table, clock)
