"""Test that window functions over keys split into buckets match a single pass over each key."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kerbline.operators import ordering
from kerbline.operators.ordering import OrderedRows
from kerbline.operators.ranks import nearest_rank_percentile, with_ranks
from kerbline.operators.skew import detect_skew
from kerbline.schemas import LONG, STRING, columns
from tests.support import (
    assert_same_rows,
    make_df,
    group_rows,
    plan_of,
    collect_rows,
    collect_sorted_values,
)

SCHEMA = columns(key=STRING, at=LONG, amount=LONG, reading=LONG)
STEPS = {
    "previous": ordering.previous("reading"),
    "following": ordering.following("reading"),
    "position": ordering.position(),
    "running_sum": ordering.running_sum("amount"),
    "running_max": ordering.running_max("reading"),
    "running_min": ordering.running_min("reading"),
    "earlier_max": ordering.earlier_max("reading"),
    "key_total": ordering.key_total("amount"),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [
        {
            "key": rng.choice(["hot", "hot", "warm", f"cold {rng.randrange(40)}"]),
            "at": sort_value,
            "amount": rng.randint(-5, 5),
            "reading": rng.choice([None, rng.randrange(1000)]),
        }
        for sort_value in rng.sample(range(-500, 500), 600)
    ]


def reference_scan(rows, key_fn):
    expected = []
    for group in group_rows(sorted(rows, key=lambda row: row["at"]), key_fn).values():
        readings = [row["reading"] for row in group]
        amounts = [row["amount"] for row in group]
        for n, row in enumerate(group):
            preceding_readings = [value for value in readings[:n] if value is not None]
            running_readings = [
                value for value in readings[: n + 1] if value is not None
            ]
            window_values = {
                "previous": [None, *readings][n],
                "following": [*readings, None][n + 1],
                "position": n + 1,
                "running_sum": sum(amounts[: n + 1]),
                "running_max": max(running_readings, default=None),
                "running_min": min(running_readings, default=None),
                "earlier_max": max(preceding_readings, default=None),
                "key_total": sum(amounts),
            }
            expected.append(row | window_values)
    return expected


def scan_all(ordered):
    return collect_rows(ordered.scan(**STEPS).to_frame())


@pytest.mark.parametrize("session", ["spark", "huge_spark"])
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "one order"])
def test_window_functions_match_reference(request, session, keys, rows):
    ordered = OrderedRows.of(
        make_df(request.getfixturevalue(session), rows, SCHEMA), keys, ["at"]
    )
    expected = reference_scan(rows, lambda row: tuple(row[key] for key in keys))
    assert_same_rows(scan_all(ordered), expected)


def test_scan_handles_buckets_emptied_by_filter(huge_spark, rows):
    ordered = OrderedRows.of(make_df(huge_spark, rows, SCHEMA), ["key"], ["at"])
    filtered_rows = [row for row in rows if abs(row["at"]) > 400]
    actual = scan_all(ordered.where(F.abs("at") > 400))
    assert_same_rows(actual, reference_scan(filtered_rows, lambda row: row["key"]))


def test_bucket_boundaries_can_come_from_larger_table(huge_spark, rows):
    df = make_df(huge_spark, rows, SCHEMA)
    ordered = OrderedRows.of(df.where("amount > 2"), ["key"], ["at"], drawn_from=df)
    filtered_rows = [row for row in rows if row["amount"] > 2]
    assert_same_rows(
        scan_all(ordered), reference_scan(filtered_rows, lambda row: row["key"])
    )


def test_hot_key_bucket_size_is_bounded(huge_spark, rows):
    ordered = OrderedRows.of(make_df(huge_spark, rows, SCHEMA), ["key"], ["at"])
    combined_df = ordered.pieces.unionByName(ordered.whole, allowMissingColumns=True)
    assert (
        max(
            collect_sorted_values(combined_df.groupBy("key", "_piece").count(), "count")
        )
        <= 40
    )


def test_chained_hot_key_scans_read_source_once(huge_spark, rows):
    rows_read = huge_spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_df(huge_spark, rows, SCHEMA).mapInArrow(count_rows_read, SCHEMA)
    ordered = OrderedRows.of(df, ["key"], ["at"])
    initial_count = rows_read.value
    scan_all(ordered.scan(n=ordering.position()).scan(m=ordering.previous("n")))
    assert rows_read.value - initial_count == len(rows)


def test_chained_scans_share_one_shuffle_and_sort_without_skew(spark, rows):
    ordered = OrderedRows.of(make_df(spark, rows, SCHEMA), ["key"], ["at"])
    chained = (
        ordered.scan(n=ordering.position())
        .where(F.col("n") > 1)
        .scan(m=ordering.position())
    )
    plan = plan_of(chained.to_frame())
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_detect_skew_flags_only_keys_far_above_rows_per_task(huge_spark):
    ids_df = huge_spark.range(600)
    assert detect_skew(ids_df.select((F.col("id") % 30).alias("key")), ["key"]) is None
    null_skewed_df = ids_df.select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert list(detect_skew(null_skewed_df, ["key"]).pieces_by_key_hash.values()) == [
        10
    ]


def test_percentiles_are_exact_when_one_value_spans_many_buckets(huge_spark, rows):
    ranked_df = with_ranks(
        make_df(huge_spark, rows, SCHEMA).select("key", "amount"), ["key"], "amount"
    )
    percentiles = [nearest_rank_percentile("amount", p).alias(f"p{p}") for p in (7, 50)]
    expected = []
    for key, group in sorted(group_rows(rows, lambda row: row["key"]).items()):
        amounts = sorted(row["amount"] for row in group)
        expected.append(
            (key, *[amounts[math.ceil(len(amounts) * p / 100) - 1] for p in (7, 50)])
        )
    assert (
        collect_sorted_values(
            ranked_df.groupBy("key").agg(*percentiles), "key", "p7", "p50"
        )
        == expected
    )
