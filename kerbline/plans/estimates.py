"""Approximate metrics from sketches and samples, for cases where exact results cost too much."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.payloads import parse_json_lenient
from kerbline.functions.times import micros_between, utc_date
from kerbline.operators.joins import join_lookup, semi_join
from kerbline.operators.key_filter import BloomFilter
from kerbline.operators.register import UNSPECIFIED_KIND, get_slot_kinds, with_district
from kerbline.operators.rows import with_expensive_columns
from kerbline.operators.slots import stays
from kerbline.operators.validation import valid_records
from kerbline.schemas import EVENT_VALUES_SCHEMA, SLOT_KEY
from kerbline.scratch import materialize
from kerbline.sources.tables import read_log, read_table

# A HyperLogLog sketch of 2^n registers has a standard error of 1.04 / sqrt(2^n): 0.8% and 0.3%.
SLOT_SKETCH_BITS = 14
ID_SKETCH_BITS = 17

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Tracking this many lots bounds the error of each count by about 0.02% of all records.
MAX_TRACKED_LOTS = 10_000
HEAVY_HITTER_SHARE = 0.0015
_SKETCH_MERGE_TASKS = 64

SAMPLE_PER_LOT = 20


def build_daily_slot_sketches(events: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HLL ``sketch`` of slots per district and UTC day."""
    return (
        with_district(events.select(*SLOT_KEY, "event_time"), lots)
        .groupBy("district", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(F.xxhash64(*SLOT_KEY), SLOT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_weekly_active_slots(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active slots using only the daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("district", F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_slots"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_slots"),
        )
        .where(F.col("events").isNotNull())
    )


def approx_active_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active slots per district for each day and its trailing week.

    One sketch per district and day is materialized, and weekly estimates merge those sketches. The
    standard error is below 1%.
    """
    events, lots = (
        read_table(spark, data_dir, name) for name in ("slot_events", "lots")
    )
    return estimate_weekly_active_slots(
        materialize(build_daily_slot_sketches(events, lots))
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log's daily duplicate rate without shuffling event ids."""
    total = F.count("*")
    distinct_ids = F.hll_sketch_estimate(F.hll_sketch_agg("event_id", ID_SKETCH_BITS))
    return (
        valid_records(read_log(spark, data_dir))
        .groupBy(utc_date("log_time").alias("log_date"))
        .agg(
            total.alias("valid_records"),
            F.least(distinct_ids, total).alias("distinct_ids"),
        )
        .withColumn("repeat_share", 1 - F.col("distinct_ids") / F.col("valid_records"))
    )


def approx_ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between event time and insert time."""
    delay = micros_between("event_time", "created_at")
    by_ingest_date = (
        read_table(spark, data_dir, "slot_events")
        .where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("ingest_date"))
    )
    return by_ingest_date.agg(
        F.count("*").alias("events"),
        *_quantiles(delay, 50, 95, 99),
        F.max(delay).alias("max_us"),
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles of closed stays for each slot kind."""
    events = read_table(spark, data_dir, "slot_events")
    closed_stays = stays(events).select(*SLOT_KEY, "started_at", "duration_us").dropna()
    slot_kinds = get_slot_kinds(read_table(spark, data_dir, "slots"))
    return (
        join_lookup(closed_stays, slot_kinds, SLOT_KEY, drawn_from=events)
        .fillna({"slot_kind": UNSPECIFIED_KIND})
        .groupBy("slot_kind")
        .agg(F.count("*").alias("stays"), *_quantiles(F.col("duration_us"), 50, 90, 99))
    )


def approx_heavy_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter lots, with at least 0.15% of log records, using bounded memory.

    Each task builds a frequent-items sketch. The sketches are merged in two stages, so that no
    single task has to merge all of them.
    """
    lot_ids = with_expensive_columns(
        read_log(spark, data_dir),
        lot_id=parse_json_lenient(F.col("payload"), ["lot_id"])["lot_id"],
    ).select("lot_id", (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merger"))
    max_tracked = F.lit(MAX_TRACKED_LOTS)
    k = F.lit(int(2 / HEAVY_HITTER_SHARE))
    merged = (
        lot_ids.dropna()
        .groupBy("merger")
        .agg(
            F.call_function("approx_top_k_accumulate", "lot_id", max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row for empty input.
        .groupBy(F.lit("log"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("records").alias("total_records"),
        )
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", k)
    return merged.select(
        F.inline(top_k).alias("lot_id", "records"), "total_records"
    ).where(F.col("records") >= F.col("total_records") * HEAVY_HITTER_SHARE)


def stored_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter the log's ids with a Bloom filter of stored ids, then look up the candidates.

    ``maybe_stored`` is the filter's result, which has no false negatives. ``is_stored`` is exact.
    """
    stored_ids = read_table(spark, data_dir, "slot_events").select("event_id")
    incoming_ids = (
        valid_records(read_log(spark, data_dir)).select("event_id").distinct()
    )
    probed = BloomFilter.of(stored_ids, stored_ids.count()).probe(incoming_ids)
    flagged = materialize(probed.withColumnRenamed("maybe_present", "maybe_stored"))
    hits = flagged.where("maybe_stored")
    misses = flagged.where("NOT maybe_stored")
    confirmed = semi_join(stored_ids, hits.select("event_id")).withColumn(
        "is_stored", F.lit(True)
    )
    return (
        hits.join(confirmed, "event_id", "left")
        .unionByName(misses, allowMissingColumns=True)
        .fillna({"is_stored": False})
    )


def audit_sample_per_lot(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to 20 events per lot, weighted to the lot's event count.

    Rows are ranked by a hash of the id and ``seed``, so the sample is deterministic regardless of
    input order.
    """
    events = read_table(spark, data_dir, "slot_events")
    window = Window.partitionBy("lot_id").orderBy(
        F.xxhash64("event_id", F.lit(seed)), "event_id"
    )
    stratum_size = F.col("lot_events")
    return (
        events.withColumn("turn", F.row_number().over(window))
        .where(F.col("turn") <= SAMPLE_PER_LOT)
        .join(events.groupBy("lot_id").agg(F.count("*").alias("lot_events")), "lot_id")
        .withColumn(
            "weight", stratum_size / F.least(stratum_size, F.lit(SAMPLE_PER_LOT))
        )
        .select(*EVENT_VALUES_SCHEMA.names, "lot_events", "weight")
    )


def _quantiles(value: Column, *percentiles: int) -> list[Column]:
    """Build approximate percentile aggregates (``p50_us`` and so on) that share one sketch."""
    estimates = F.percentile_approx(
        value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{p}_us") for i, p in enumerate(percentiles)]
