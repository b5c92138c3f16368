"""Streaming aggregations: tumbling and sliding windows, hourly reject rates and feed sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import MINUTE, micros_between, to_period_index, utc_hour
from kerbline.operators.status import get_slot_status_rows, status_rows
from kerbline.operators.validation import validate_records
from kerbline.schemas import DOUBLE, BOOLEAN, TIMESTAMP, LONG, SLOT_KEY, STRING, columns
from kerbline.sources.replay import in_time_order, replay_log
from kerbline.storage.revised import UpsertTable
from kerbline.storage.sinks import append_to_folder, upsert_into
from kerbline.streaming.status import deduplicate_stream

WATERMARK_DELAY = "2 hours"
SESSION_GAP = 30 * MINUTE
DELAY_THRESHOLD = 10 * MINUTE

WINDOW_COUNT_SCHEMA = columns(
    lot_id=STRING, window_start=TIMESTAMP, records=LONG, entries=LONG
)
SLIDING_COUNT_SCHEMA = columns(lot_id=STRING, window_start=TIMESTAMP, arrivals=LONG)
REJECT_RATE_SCHEMA = columns(
    hour_start=TIMESTAMP,
    records=LONG,
    rejected=LONG,
    reject_share=DOUBLE,
    alert=BOOLEAN,
)
SESSION_SCHEMA = columns(
    lot_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    records=LONG,
    delayed_records=LONG,
)


def start_window_counts(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Append each lot's 15-minute counts once the two-hour watermark passes the window's end.

    The window's state is then evicted, and late records for it are dropped.
    """
    counts = (
        get_slot_status_rows(records)
        .withWatermark("event_timestamp", WATERMARK_DELAY)
        .groupBy("lot_id", F.window("event_timestamp", "15 minutes"))
        .agg(F.count("*").alias("records"), F.count_if("occupied").alias("entries"))
        .withColumn("window_start", F.col("window.start"))
        .select(*WINDOW_COUNT_SCHEMA.names)
    )
    return append_to_folder(
        counts, target, checkpoint, stateful=True, keep_running=keep_running
    )


def sliding_arrivals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that :func:`start_sliding_arrivals` upserts into."""
    return UpsertTable(spark, path, SLIDING_COUNT_SCHEMA, ["lot_id", "window_start"])


def start_sliding_arrivals(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Upsert each lot's arrival counts over one-hour windows that slide every 15 minutes.

    Resent records are deduplicated. A record updates its four windows however late it arrives.
    """
    entries = get_slot_status_rows(records).where("occupied")
    counts = (
        deduplicate_stream(entries, [*SLOT_KEY, "event_timestamp"])
        .groupBy("lot_id", F.window("event_timestamp", "1 hour", "15 minutes"))
        .agg(F.count("*").alias("arrivals"))
        .withColumn("window_start", F.col("window.start"))
    )
    table = sliding_arrivals_table(records.sparkSession, target)
    return upsert_into(counts, table, checkpoint, keep_running=keep_running)


def reject_rates_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that :func:`start_reject_rates` upserts into."""
    return UpsertTable(spark, path, REJECT_RATE_SCHEMA, ["hour_start"])


def start_reject_rates(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Upsert the share of invalid records per hour of log time, with an alert flag above 10%."""
    hourly_rates = (
        validate_records(records)
        .groupBy(utc_hour("log_time").alias("hour_start"))
        .agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
        .withColumn("reject_share", F.col("rejected") / F.col("records"))
        .withColumn("alert", F.col("rejected") * 10 > F.col("records"))
    )
    table = reject_rates_table(records.sparkSession, target)
    return upsert_into(hourly_rates, table, checkpoint, keep_running=keep_running)


def start_feed_sessions(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Upsert each lot's partial session aggregates for :func:`read_feed_sessions` to merge.

    Records in the same 30-minute period always share a session, so one row is stored per lot and
    period. A record updates its row however late it arrives, and may merge two sessions.
    """
    is_delayed = micros_between("event_timestamp", "kafka_timestamp") > DELAY_THRESHOLD
    partial_sessions = (
        status_rows(records)
        .where(F.col("lot_id").isNotNull())
        .groupBy(
            "lot_id", to_period_index("kafka_timestamp", SESSION_GAP).alias("period")
        )
        .agg(
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
            F.count("*").alias("records"),
            F.count_if(is_delayed).alias("delayed_records"),
        )
    )
    table = _partial_sessions_table(records.sparkSession, target)
    return upsert_into(partial_sessions, table, checkpoint, keep_running=keep_running)


def read_feed_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Return each lot's sessions, split at gaps of more than 30 minutes of log time."""
    lot_window = Window.partitionBy("lot_id").orderBy("period")
    after_outage = (
        micros_between(F.lag("last_seen").over(lot_window), "first_seen") > SESSION_GAP
    )
    return (
        _partial_sessions_table(spark, target)
        .read()
        .withColumn("after_outage", after_outage)
        .withColumn("outages", F.count_if("after_outage").over(lot_window))
        .groupBy("lot_id", "outages")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *[F.sum(name).alias(name) for name in ("records", "delayed_records")],
        )
        .select(*SESSION_SCHEMA.names)
    )


def stream_lot_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return finalized 15-minute counts per lot, using a two-hour watermark."""
    target = replay_log(spark, data_dir, start_window_counts, in_time_order)
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(target)


def stream_sliding_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated arrivals per lot over sliding one-hour windows, including late records."""
    target = replay_log(spark, data_dir, start_sliding_arrivals)
    return sliding_arrivals_table(spark, target).read()


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of invalid records per hour, and flag hours in which it exceeds 10%."""
    target = replay_log(spark, data_dir, start_reject_rates)
    return reject_rates_table(spark, target).read()


def stream_lot_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each lot's log records; the gaps between sessions are feed outages."""
    return read_feed_sessions(
        spark, replay_log(spark, data_dir, start_feed_sessions, in_time_order)
    )


def _partial_sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, columns(SESSION_SCHEMA, period=LONG), ["lot_id", "period"]
    )
