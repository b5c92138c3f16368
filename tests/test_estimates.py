"""Tests that approximate results stay within their stated error bounds."""

import bisect
import math
import statistics
from collections import Counter
from operator import itemgetter

import pytest

from kerbline.catalog import prepend_shared_views
from kerbline.plans import estimates
from tests.support import (
    at,
    event,
    group_rows,
    record,
    collect_rows,
    query_duckdb,
    table_rows,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, query):
    return query_duckdb(data_dir, prepend_shared_views(query))


def assert_quantiles(row, values, percentiles, tolerance):
    values = sorted(values)
    for percentile in percentiles:
        estimate = row[f"p{percentile}_us"]
        lower_rank = bisect.bisect_left(values, estimate)
        upper_rank = bisect.bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) - tolerance
            <= percentile / 100
            <= upper_rank / len(values) + tolerance
        )


def test_weekly_active_slots_merge_daily_sketches(spark, tmp_path):
    slots_by_day = {0: range(9000), 1: range(6000, 20_000), 7: range(100), 20: range(3)}
    events = [
        event(
            day * 10**6 + slot,
            time=at(days=day),
            slot=str(slot // 2),
            lot=f"L{slot % 2}",
        )
        for day, slots in slots_by_day.items()
        for slot in slots
    ]
    result = estimates.approx_active_slots(
        spark, write_tables(tmp_path, slot_events=events)
    )
    rows = collect_rows(result.orderBy("event_date"))
    daily_counts = [len(slots) for slots in slots_by_day.values()]
    assert [(row["district"], row["events"]) for row in rows] == [
        ("unknown", n) for n in daily_counts
    ]
    assert [row["day_slots"] for row in rows] == pytest.approx(daily_counts, rel=0.05)
    assert [row["week_slots"] for row in rows] == pytest.approx(
        [9000, 20_000, 14_100, 3], rel=0.05
    )


def test_daily_distinct_id_counts_are_within_tolerance(spark, data_dir):
    expected_rows = query_exact_rows(
        data_dir,
        "SELECT log_time::DATE AS log_date, count(*) AS records, count(DISTINCT event_id) AS ids "
        "FROM valid_records GROUP BY ALL",
    )
    rows = collect_rows(
        estimates.approx_duplicate_rate(spark, data_dir).orderBy("log_date")
    )
    for row, expected in zip(
        rows, sorted(expected_rows, key=itemgetter("log_date")), strict=True
    ):
        assert (row["log_date"], row["valid_records"]) == (
            expected["log_date"],
            expected["records"],
        )
        assert row["distinct_ids"] == pytest.approx(expected["ids"], rel=0.02)
        assert row["repeat_share"] == 1 - row["distinct_ids"] / expected["records"] >= 0


def test_ingest_delay_quantiles_are_within_tolerance(spark, data_dir):
    expected_rows = query_exact_rows(
        data_dir,
        "SELECT created_at::DATE AS day, list(epoch_us(created_at - event_time)) AS delays "
        "FROM stored_events WHERE created_at IS NOT NULL GROUP BY ALL",
    )
    delays_by_day = {expected["day"]: expected["delays"] for expected in expected_rows}
    for row in collect_rows(estimates.approx_ingest_delay_quantiles(spark, data_dir)):
        values = delays_by_day.pop(row["ingest_date"])
        assert (row["events"], row["max_us"]) == (len(values), max(values))
        assert_quantiles(row, values, (50, 95, 99), 0.002)
    assert not delays_by_day


def test_dwell_quantiles_are_within_tolerance(spark, data_dir):
    expected_rows = query_exact_rows(
        data_dir,
        """
        SELECT coalesce(kind, 'unspecified') AS slot_kind, list(duration_us) AS lengths
        FROM slot_stays LEFT JOIN (
            SELECT DISTINCT lot_id, slot_id, coalesce(slot_kind, 'unspecified') AS kind FROM slots
        ) USING (lot_id, slot_id)
        WHERE duration_us IS NOT NULL GROUP BY ALL
        """,
    )
    durations_by_kind = {
        expected["slot_kind"]: expected["lengths"] for expected in expected_rows
    }
    for row in collect_rows(estimates.approx_dwell_quantiles(spark, data_dir)):
        values = durations_by_kind.pop(row["slot_kind"])
        assert row["stays"] == len(values)
        assert_quantiles(row, values, (50, 90, 99), 0.005)
    assert not durations_by_kind


def test_finds_heavy_hitters_when_lot_count_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter(
        {f"rare {number}": 1 for number in range(4 * estimates.MAX_TRACKED_LOTS)}
    )
    counts.update({"flood": 20_000, "just heavy": 121, "": 300, "just light": 60})
    lots = [*counts.elements(), None]
    log = [record(offset, {"lot_id": lot}) for offset, lot in enumerate(lots)]
    rows = collect_rows(
        estimates.approx_heavy_lots(spark, write_tables(tmp_path, event_log=log))
    )
    assert sorted(row["lot_id"] for row in rows) == ["", "flood", "just heavy"]
    for row in rows:
        assert row["total_records"] == counts.total()
        assert row["records"] == pytest.approx(
            counts[row["lot_id"]], abs=0.0005 * counts.total()
        )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_ids = {
        row["event_id"]
        for row in query_exact_rows(data_dir, "SELECT event_id FROM slot_events")
    }
    incoming_ids = {
        row["event_id"]
        for row in query_exact_rows(data_dir, "SELECT event_id FROM valid_records")
    }
    rows = collect_rows(estimates.stored_id_prefilter(spark, data_dir))
    assert sorted(row["event_id"] for row in rows) == sorted(incoming_ids)
    assert {
        row["event_id"] for row in rows if row["is_stored"]
    } == incoming_ids & stored_ids
    candidate_ids = {row["event_id"] for row in rows if row["maybe_stored"]}
    assert candidate_ids >= incoming_ids & stored_ids
    assert len(candidate_ids - stored_ids) <= 0.02 * len(incoming_ids - stored_ids)


def test_sample_is_uniform_over_time_and_stratified_by_lot(spark, data_dir):
    relative_ranks = {}
    events_by_lot = group_rows(
        table_rows(data_dir, "slot_events"), itemgetter("lot_id")
    )
    for events in events_by_lot.values():
        events.sort(key=itemgetter("event_time", "event_id"))
        relative_ranks |= {
            row["event_id"]: (n + 0.5) / len(events) for n, row in enumerate(events)
        }
    sample = collect_rows(estimates.audit_sample_per_lot(spark, data_dir))
    sample_by_lot = group_rows(sample, itemgetter("lot_id"))
    for lot, events in events_by_lot.items():
        assert len({row["event_id"] for row in sample_by_lot[lot]}) == min(
            20, len(events)
        )
        assert sum(row["weight"] for row in sample_by_lot[lot]) == pytest.approx(
            len(events)
        )
    mean_rank = statistics.fmean(relative_ranks[row["event_id"]] for row in sample)
    assert mean_rank == pytest.approx(0.5, abs=1.5 / math.sqrt(len(sample)))


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    def sample_event_ids(data_dir, seed):
        return collect_sorted_values(
            estimates.audit_sample_per_lot(spark, data_dir, seed), "event_id"
        )

    reversed_dir = write_tables(
        tmp_path, slot_events=table_rows(awkward_dir, "slot_events")[::-1]
    )
    assert (
        sample_event_ids(reversed_dir, 0)
        == sample_event_ids(awkward_dir, 0)
        != sample_event_ids(awkward_dir, 1)
    )
