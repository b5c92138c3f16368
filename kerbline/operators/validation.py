"""Strict log parsing and validation of the event table's constraints.

Parquet enforces no key, length or not-null constraints, so every write path uses this module.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.fields import normalize_uuid, exceeds_length
from kerbline.functions.payloads import (
    has_keys,
    is_valid_json,
    parse_json_strict,
    decode_utf8,
)
from kerbline.functions.times import parse_timestamp_strict
from kerbline.operators.rows import first_per_key, with_expensive_columns
from kerbline.schemas import (
    EVENT_VALUES_SCHEMA,
    LOG_ORDER,
    LOG_RECORD_SCHEMA,
    MAX_FIELD_LENGTHS,
    WIRE_FIELDS,
)


def validate_records(records: DataFrame) -> DataFrame:
    """Validate batch or streaming log records without failing on invalid input.

    Adds ``sent``, the five raw wire fields; the values that the table would store; and ``reason``,
    which is null for a valid record and otherwise the first applicable of ``malformed_json``,
    ``not_object``, ``missing_key`` and the reasons from :func:`validate_fields`.

    Valid records are parsed once. Only invalid ones are parsed again, to classify the error.
    """
    text = decode_utf8(F.col("payload"))
    raw_fields = F.col("sent")
    parse_error = F.when(
        raw_fields.isNull(),
        F.when(is_valid_json(text), "not_object").otherwise("malformed_json"),
    ).when(_any_null(raw_fields) & ~has_keys(text, WIRE_FIELDS), "missing_key")
    parsed_df = records.withColumn("sent", parse_json_strict(text, WIRE_FIELDS))
    return validate_fields(
        with_expensive_columns(parsed_df, _fault=parse_error), F.col("_fault")
    ).drop("_fault")


def validate_fields(df: DataFrame, prior_error: Column | None = None) -> DataFrame:
    """Apply the table's constraints to ``sent``, a struct of the five wire fields as strings.

    Adds the values to store and ``reason``, which is ``prior_error`` if non-null and otherwise the
    first applicable of ``bad_uuid``, ``bad_timestamp``, ``too_long`` and ``null_value``.
    """
    raw_fields = F.col("sent")
    event_id = F.col("_event_id")
    event_time = F.col("_event_time")
    converted_df = df.withColumns(
        {
            "_event_id": normalize_uuid(raw_fields["event_id"]),
            "_event_time": parse_timestamp_strict(raw_fields["timestamp"]),
        }
    )
    too_long = reduce(
        operator.or_,
        [exceeds_length(raw_fields[name], n) for name, n in MAX_FIELD_LENGTHS.items()],
    )
    reason = (
        F.when(raw_fields["event_id"].isNotNull() & event_id.isNull(), "bad_uuid")
        .when(
            raw_fields["timestamp"].isNotNull() & event_time.isNull(), "bad_timestamp"
        )
        .when(too_long, "too_long")
        .when(_any_null(raw_fields), "null_value")
    )
    return with_expensive_columns(
        converted_df,
        event_id=event_id,
        **{
            name: F.substring(raw_fields[name], 1, limit)
            for name, limit in MAX_FIELD_LENGTHS.items()
        },
        event_time=event_time,
        reason=reason if prior_error is None else F.coalesce(prior_error, reason),
    ).drop("_event_id", "_event_time")


def reject_nul_characters(validated_df: DataFrame) -> DataFrame:
    """Reject text containing a NUL character, which would fail the whole batch in some databases."""
    has_nul = F.concat(*MAX_FIELD_LENGTHS).contains("\0")
    return validated_df.withColumn(
        "reason", F.coalesce("reason", F.when(has_nul, "nul_in_text"))
    )


def verdicts(records: DataFrame, allow_nul: bool = True) -> DataFrame:
    """Validate records, keeping only the data that :func:`accepted` and :func:`rejected` need."""
    validated_df = validate_records(records).drop("sent")
    validated_df = validated_df if allow_nul else reject_nul_characters(validated_df)
    return validated_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the event values, log position and log time of the records that passed validation."""
    valid_df = validated_df.where(F.col("reason").isNull())
    return valid_df.select(*EVENT_VALUES_SCHEMA.names, *LOG_ORDER, "log_time")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, unchanged, with their rejection reason."""
    return validated_df.where(F.col("reason").isNotNull()).select(
        *LOG_RECORD_SCHEMA.names, "reason"
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Validate log records and return the valid ones, including duplicate ids."""
    return accepted(validate_records(records))


def deduplicate_records(valid_df: DataFrame) -> DataFrame:
    """Keep the first record per ``event_id`` in log order, as row-by-row inserts would."""
    return first_per_key(valid_df, ["event_id"], LOG_ORDER)


def _any_null(raw_fields: Column) -> Column:
    return reduce(operator.or_, [raw_fields[name].isNull() for name in WIRE_FIELDS])
