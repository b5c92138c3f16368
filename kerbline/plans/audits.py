"""Ingest audits: record outcomes, field normalization, duplicates and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.payloads import (
    get_json_field_types,
    parse_json_lenient,
    parse_json_strict,
    decode_utf8,
)
from kerbline.functions.times import format_iso_timestamp, utc_date
from kerbline.operators.joins import join_lookup
from kerbline.operators.rows import with_expensive_columns
from kerbline.operators.status import status_rows
from kerbline.operators.validation import (
    validate_records,
    deduplicate_records,
    rejected,
    valid_records,
)
from kerbline.schemas import EVENT_VALUES_SCHEMA, LOG_ORDER, SLOT_KEY, WIRE_FIELDS
from kerbline.scratch import materialize
from kerbline.sources.tables import read_log, read_table


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records by ingest outcome for each day and partition.

    Each record gets the first matching outcome: ``rejected``; ``already_stored`` if its id is in
    the table; ``duplicate`` of an earlier valid record in log order; otherwise ``inserted``.
    """
    validated = validate_records(read_log(spark, data_dir))
    stored = read_table(spark, data_dir, "slot_events").select(
        "event_id", F.lit(1).alias("known")
    )

    # Aggregate to one row per id, day and partition. Rejected records are grouped under a null id.
    id_counts = validated.groupBy(
        F.when(F.col("reason").isNull(), F.col("event_id")).alias("event_id"),
        utc_date("log_time").alias("log_date"),
        "log_partition",
    ).agg(F.count("*").alias("copies"), F.min("log_offset").alias("log_offset"))

    pos = F.struct(*LOG_ORDER)
    is_rejected = F.col("event_id").isNull()
    is_stored = F.col("known").isNotNull()
    is_new = ~is_rejected & ~is_stored
    inserted_count = F.count_if(is_new & F.col("holds_first"))
    total_count, rejected_count, stored_count, new_count = (
        F.sum(F.when(condition, F.col("copies")).otherwise(0))
        for condition in (F.lit(True), is_rejected, is_stored, is_new)
    )
    return (
        id_counts.withColumn(
            "holds_first", pos == F.min(pos).over(Window.partitionBy("event_id"))
        )
        .join(stored, "event_id", "left")
        .groupBy("log_date", "log_partition")
        .agg(
            total_count.alias("records"),
            rejected_count.alias("rejected"),
            stored_count.alias("already_stored"),
            (new_count - inserted_count).alias("duplicate"),
            inserted_count.alias("inserted"),
        )
    )


def ingest_ignored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid records that deduplication silently drops, and what is kept instead.

    ``outcome`` is ``already_stored``, or ``duplicate`` of the record at ``kept_partition`` and
    ``kept_offset``. ``conflicts`` is true if the record's values differ from the retained row,
    which means that the producer is reusing ids and an event is being lost.
    """
    valid = materialize(valid_records(read_log(spark, data_dir)).drop("log_time"))
    value_cols = EVENT_VALUES_SCHEMA.names[1:]
    deduped = deduplicate_records(valid)
    stored = read_table(spark, data_dir, "slot_events")
    is_new = stored["event_time"].isNull()
    retained = materialize(
        deduped.join(stored, "event_id", "left").select(
            "event_id",
            *[
                F.coalesce(stored[name], deduped[name]).alias(f"kept_{name}")
                for name in value_cols
            ],
            F.when(is_new, F.col("log_partition")).alias("kept_partition"),
            F.when(is_new, F.col("log_offset")).alias("kept_offset"),
        )
    )
    outcome = F.when(F.col("kept_offset").isNull(), "already_stored").otherwise(
        "duplicate"
    )
    has_conflict = F.greatest(
        *[F.col(name) != F.col(f"kept_{name}") for name in value_cols]
    )
    return (
        join_lookup(valid, retained, ["event_id"])
        .where("NOT (log_partition <=> kept_partition AND log_offset <=> kept_offset)")
        .withColumns({"outcome": outcome, "conflicts": has_conflict})
        .select(
            *LOG_ORDER,
            "event_id",
            "outcome",
            "kept_partition",
            "kept_offset",
            "conflicts",
        )
    )


def ingest_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of valid records whose values are changed by normalization.

    Ids are canonicalized, timestamps converted to UTC, and spaces beyond a length limit trimmed.
    Producers whose records appear here do not follow the wire format.
    """
    valid = validate_records(read_log(spark, data_dir)).where(F.col("reason").isNull())
    field_structs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("sent")[name].alias("sent"),
            F.col(name).alias("stored"),
        )
        for name in WIRE_FIELDS
    ]
    return (
        valid.withColumn("timestamp", format_iso_timestamp("event_time"))
        .select(*LOG_ORDER, F.inline(F.array(*field_structs)))
        .where(F.col("sent") != F.col("stored"))
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids and count the records that conflict with the first occurrence.

    ``spellings`` counts the distinct raw forms of the id, and ``versions`` the distinct events
    that use it. A single version means harmless retries; ``conflicting`` records are lost events.
    """
    valid = validate_records(read_log(spark, data_dir)).where(F.col("reason").isNull())
    occurrences = valid.select(
        "event_id",
        "log_time",
        F.col("sent.event_id").alias("spelling"),
        F.struct(*EVENT_VALUES_SCHEMA.names[1:]).alias("version"),
        F.struct(*LOG_ORDER).alias("place"),
    )
    # Grouping sets produce one row per version and one per raw form of each id in a single pass.
    variants = occurrences.groupingSets(
        [["event_id", "version"], ["event_id", "spelling"]],
        "event_id",
        "version",
        "spelling",
    ).agg(
        F.count("*").alias("records"),
        F.min("place").alias("place"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
    )
    is_version_row = F.col("spelling").isNull()
    id_stats = variants.groupBy("event_id").agg(
        F.sum(F.when(is_version_row, F.col("records"))).alias("copies"),
        F.count("spelling").alias("spellings"),
        F.count_if(is_version_row).alias("versions"),
        F.min(F.when(is_version_row, F.struct("place", "records"))).alias("first"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return id_stats.where(F.col("copies") > 1).select(
        "event_id",
        "copies",
        "spellings",
        "versions",
        (F.col("copies") - F.col("first.records")).alias("conflicting"),
        F.col("first.place.log_partition").alias("first_partition"),
        F.col("first.place.log_offset").alias("first_offset"),
        "first_seen",
        "last_seen",
    )


def flow_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per lot and reason, the records that the status job accepts but ingest rejects.

    These explain discrepancies between a live view and the stored history. Only records from which
    the status job can parse a lot and a slot are counted.
    """
    rejects = rejected(validate_records(read_log(spark, data_dir)))
    parsed = with_expensive_columns(
        rejects, shown=parse_json_lenient(F.col("payload"), WIRE_FIELDS)
    )
    return (
        parsed.select("shown.*", "reason", "log_time")
        .dropna(subset=SLOT_KEY)
        .groupBy("lot_id", "reason")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_entry()).alias("shown_occupied"),
            F.count_distinct("slot_id").alias("slots"),
            F.max("log_time").alias("last_seen"),
        )
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload JSON keys and value types, with counts and first and last seen times.

    Covers the top-level keys of every well-formed object, including invalid events. Keys that are
    not ``declared`` in the wire format indicate new or misspelled fields.
    """
    text = decode_utf8(F.col("payload"))
    fields = F.when(
        parse_json_strict(text, WIRE_FIELDS[:1]).isNotNull(), get_json_field_types(text)
    )
    return (
        read_log(spark, data_dir)
        .select("log_time", F.inline(fields))
        .groupBy("json_key", "value_kind")
        .agg(
            F.count("*").alias("records"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
        .withColumn("declared", F.col("json_key").isin(*WIRE_FIELDS))
    )


def status_strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that would fail the status job in strict time mode.

    These have a non-null timestamp that cannot be parsed. ``stops_first`` flags the one with the
    lowest offset in each partition.
    """
    unparseable = materialize(
        status_rows(read_log(spark, data_dir))
        .where(F.col("timestamp").isNotNull() & F.col("event_timestamp").isNull())
        .select("partition", "offset", "event_id", "timestamp")
        .toDF(*LOG_ORDER, "event_id", "time_text")
    )
    min_offsets = unparseable.groupBy("log_partition").agg(
        F.min("log_offset").alias("first_offset")
    )
    return join_lookup(unparseable, min_offsets, ["log_partition"]).select(
        *unparseable.columns,
        (F.col("log_offset") == F.col("first_offset")).alias("stops_first"),
    )
