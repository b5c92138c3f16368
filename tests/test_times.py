"""Tests for timestamp formatting and bucketing. The session time zone has a large UTC offset."""

from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.functions import times
from kerbline.operators.rows import TimeRange
from kerbline.schemas import TIMESTAMP, columns
from tests.support import START, at, make_df, collect_rows, collect_sorted_values

TIMESTAMPS = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


def make_timestamps_df(spark, timestamps):
    return make_df(
        spark, [{"at": timestamp} for timestamp in timestamps], columns(at=TIMESTAMP)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(TIMESTAMPS, min_size=30, max_size=60))
def test_iso_format_and_utc_buckets_match_python_datetime(spark, timestamps):
    result_df = make_timestamps_df(spark, timestamps).withColumns(
        {
            "text": times.format_iso_timestamp("at"),
            "date": times.utc_date("at"),
            "hour": times.utc_hour("at"),
        }
    )
    for row in collect_rows(
        result_df.withColumn("back", times.parse_timestamp_strict(F.col("text")))
    ):
        assert row["text"] == row["at"].isoformat(timespec="microseconds")
        assert row["back"] == row["at"]
        assert row["date"] == row["at"].date()
        assert row["hour"] == row["at"].replace(minute=0, second=0, microsecond=0)


def test_local_hour_and_weekday_respect_utc_offsets_and_dst(spark):
    time_zones = [
        "Europe/Vienna",
        "Asia/Kathmandu",
        "Australia/Lord_Howe",
        "America/St_Johns",
        "UTC",
    ]
    zone_col = F.col("zone")
    result_df = (
        make_timestamps_df(spark, [at(minutes=15 * n) for n in range(4 * 24 * 10)])
        .withColumn("zone", F.explode(F.lit(time_zones)))
        .withColumn("hour", times.local_hour("at", zone_col))
        .withColumn("weekday", times.local_weekday("at", zone_col))
    )
    for row in collect_rows(result_df):
        local_time = row["at"].astimezone(ZoneInfo(row["zone"]))
        assert (row["weekday"], row["hour"]) == (
            local_time.isoweekday(),
            local_time.hour,
        )


def test_job_clock_normalizes_naive_and_aware_datetimes(spark):
    equivalent_times = [
        START,
        START.replace(tzinfo=None),
        START.astimezone(timezone(timedelta(hours=-7))),
    ]
    timestamp_col = F.explode(F.array(*map(times.job_clock, equivalent_times))).alias(
        "at"
    )
    assert (
        collect_sorted_values(spark.range(1).select(timestamp_col), "at") == [START] * 3
    )


def test_time_range_returns_overlapping_periods_and_contained_boundaries():
    assert list(TimeRange(-15, 20).periods(10)) == [-2, -1, 0, 1, 2]
    assert list(TimeRange(-15, 20).boundaries(10)) == [-1, 0, 1, 2]
    assert list(TimeRange(11, 19).boundaries(10)) == []
