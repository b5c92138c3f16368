"""Log monitoring: offset gaps, partition load, delivery lag, out-of-order events and stalls.

A topic has few partitions, so each is a hot key. These plans avoid processing a whole log
partition in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    micros_between,
    to_period_index,
    utc_hour,
)
from kerbline.operators.joins import join_lookup, semi_join
from kerbline.operators.ordering import OrderedRows, previous, running_max
from kerbline.operators.ranks import nearest_rank_percentile, with_ranks
from kerbline.operators.rows import first_per_key
from kerbline.operators.slots import order_slot_events, is_run_start
from kerbline.operators.validation import valid_records
from kerbline.schemas import ARRIVAL_ORDER, LOG_ORDER
from kerbline.scratch import materialize
from kerbline.sources.tables import read_log, read_table

LATENESS_ALLOWANCES_S = (0, 10, 60, 600, 3600, 21600, 86400, 604800)
STALL_THRESHOLD = 30 * MINUTE

_OFFSETS_PER_BLOCK = 64


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges between the records of each partition."""
    offset_ranges = _find_contiguous_offset_ranges(
        read_table(spark, data_dir, "event_log")
    )
    offset = F.col("first_offset")
    prev_offset = F.col("offset_before")
    return (
        OrderedRows.of(offset_ranges, ["log_partition"], ["first_offset"])
        .scan(offset_before=previous("last_offset"), time_before=previous("last_time"))
        .to_frame()
        .where(offset > prev_offset + 1)
        .select(
            "log_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            "time_before",
            F.col("first_time").alias("time_after"),
        )
    )


def _find_contiguous_offset_ranges(log: DataFrame) -> DataFrame:
    """Collapse the log into contiguous offset ranges, each with its first and last offset and time.

    A block of offsets without gaps becomes one range; a block with gaps yields one range per
    record. When gaps are rare, this leaves few rows to sort.
    """
    offset = F.col("log_offset")
    time = F.col("log_time")
    block_key = ["log_partition", "block"]
    records = log.withColumn("block", floor_div(offset, _OFFSETS_PER_BLOCK))
    blocks = materialize(
        records.groupBy(*block_key).agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.min_by(time, offset).alias("first_time"),
            F.max_by(time, offset).alias("last_time"),
            (F.max(offset) - F.min(offset) >= F.count("*")).alias("has_gap"),
        )
    )
    bounds = {
        "first_offset": offset,
        "last_offset": offset,
        "first_time": time,
        "last_time": time,
    }
    row_ranges = semi_join(
        records, blocks.where("has_gap").select(*block_key)
    ).withColumns(bounds)
    block_ranges = blocks.where("NOT has_gap").select("log_partition", *bounds)
    return materialize(block_ranges.union(row_ranges.select(*block_ranges.columns)))


def log_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each partition's hourly records and bytes, and its share of the hour's records."""
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    hourly_total = F.sum("records").over(Window.partitionBy("hour_start"))
    return (
        read_table(spark, data_dir, "event_log")
        .groupBy(utc_hour("log_time").alias("hour_start"), "log_partition")
        .agg(
            F.count("*").alias("records"),
            F.sum(payload_bytes).alias("total_bytes"),
            F.max(payload_bytes).alias("max_bytes"),
        )
        .withColumn("record_share", F.col("records") / hourly_total)
    )


def delivery_lag_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the lag between event time and log time for each lot.

    A negative lag, counted in ``early_records``, means that the producer's clock is ahead.
    """
    lags = valid_records(read_log(spark, data_dir)).select(
        "lot_id", micros_between("event_time", "log_time").alias("lag")
    )
    return (
        with_ranks(lags, ["lot_id"], "lag")
        .groupBy("lot_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("lag") < 0).alias("early_records"),
            F.min("lag").alias("min_us"),
            *[
                nearest_rank_percentile("lag", p).alias(f"p{p}_us")
                for p in (50, 95, 99)
            ],
            F.max("lag").alias("max_us"),
        )
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate watermark delay would drop, and the lots affected.

    Lateness is how far a record's event time is behind the running maximum in its partition.
    """
    log = read_table(spark, data_dir, "event_log")
    valid = valid_records(read_log(spark, data_dir)).select(
        *LOG_ORDER, "lot_id", "event_time"
    )
    with_max_time = (
        OrderedRows.of(valid, ["log_partition"], ["log_offset"], drawn_from=log)
        .scan(newest=running_max("event_time"))
        .to_frame()
    )
    lateness = micros_between("event_time", "newest")
    per_lot = with_max_time.groupBy("lot_id").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(lateness > s * SECOND).alias(f"over_{s}")
            for s in LATENESS_ALLOWANCES_S
        ],
    )
    allowance_stats = [
        F.struct(
            F.lit(s).cast("long").alias("allowance_seconds"),
            F.coalesce(F.sum(f"over_{s}"), F.lit(0)).alias("late_records"),
            F.count_if(F.col(f"over_{s}") > 0).alias("late_lots"),
            (F.sum(f"over_{s}") / F.sum("records")).alias("late_share"),
        )
        for s in LATENESS_ALLOWANCES_S
    ]
    return per_lot.agg(F.array(*allowance_stats).alias("profile")).select(
        F.inline("profile")
    )


def slot_order_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per lot how often consecutive events for a slot reached the log out of order.

    Records have no partition key, so consecutive events are often ``split`` across partitions,
    where consumers have no ordering guarantee. An ``inverted`` pair is ``misleading`` if applying
    it in arrival order leaves the wrong occupied flag. Duplicates are excluded.
    """
    valid = valid_records(read_log(spark, data_dir))
    events = materialize(first_per_key(valid, ["event_id"], ARRIVAL_ORDER))
    arrival = F.struct(*ARRIVAL_ORDER)
    prev_arrival = F.col("arrival_before")
    return (
        order_slot_events(events)
        .scan(arrival_before=previous(arrival), was_occupied=previous("occupied"))
        .to_frame()
        .where(prev_arrival.isNotNull())
        .groupBy("lot_id")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("log_partition") != prev_arrival["log_partition"]).alias(
                "split"
            ),
            F.count_if(arrival < prev_arrival).alias("inverted"),
            F.count_if((arrival < prev_arrival) & is_run_start()).alias("misleading"),
        )
    )


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes between inserts, and measure the backlog of each.

    The backlog consists of events that occurred during a gap and were stored after it. A gap with
    no backlog was just an idle period.
    """
    events = read_table(spark, data_dir, "slot_events").dropna(subset=["created_at"])

    # No stall fits inside a 30-minute bucket, so only each bucket's first and last insert matter.
    insert_buckets = materialize(
        events.groupBy(
            to_period_index("created_at", STALL_THRESHOLD).alias("period")
        ).agg(
            F.min("created_at").alias("stall_end"),
            F.max("created_at").alias("last_insert"),
        )
    )
    stalls = materialize(
        OrderedRows.of(insert_buckets, [], ["period"])
        .scan(stall_start=previous("last_insert"))
        .to_frame()
        .select(
            "stall_start",
            "stall_end",
            micros_between("stall_start", "stall_end").alias("stall_us"),
        )
        .where(F.col("stall_us") > STALL_THRESHOLD)
    )

    # Bucket by time to turn the range join into an equi-join. A bucket overlaps at most two stalls.
    periods = F.sequence(
        to_period_index("stall_start", STALL_THRESHOLD),
        to_period_index("stall_end", STALL_THRESHOLD),
    )
    bucketed = events.select(
        "lot_id",
        "event_time",
        "created_at",
        to_period_index("event_time", STALL_THRESHOLD).alias("period"),
    )
    backlog = (
        join_lookup(
            bucketed,
            stalls.withColumn("period", F.explode(periods)),
            ["period"],
            "inner",
        )
        .where(
            "stall_start < event_time AND event_time < stall_end AND stall_end <= created_at"
        )
        .groupBy("stall_start")
        .agg(
            F.count("*").alias("backlog_events"),
            F.count_distinct("lot_id").alias("backlog_lots"),
        )
    )
    return stalls.join(backlog, "stall_start", "left").fillna(
        0, ["backlog_events", "backlog_lots"]
    )
