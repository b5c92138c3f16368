"""Test that the keyed log holds each valid record once, partitioned by slot and in order."""

import pytest

from kerbline.catalog import prepend_shared_views
from kerbline.operators.validation import valid_records
from kerbline.streaming.relay import to_keyed_records, start_relay, stream_keyed_relay
from tests.support import (
    assert_same_rows,
    at,
    group_rows,
    record,
    collect_rows,
    query_duckdb,
)

ARRIVALS_SQL = prepend_shared_views("""
    SELECT log_partition, log_offset, event_id, slot_id, lot_id, event_type, event_time,
           row_number() OVER (
               PARTITION BY lot_id, slot_id ORDER BY log_time, log_partition, log_offset
           ) AS slot_rank
    FROM valid_records
""")


@pytest.mark.parametrize(
    "session, data_dir", [("spark", "medium_dir"), ("huge_spark", "awkward_dir")]
)
def test_relay_partitions_by_slot_and_preserves_order(request, session, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    rows = collect_rows(stream_keyed_relay(request.getfixturevalue(session), data_dir))
    assert len({(row["out_partition"], row.pop("out_offset")) for row in rows}) == len(
        rows
    )
    slot_groups = group_rows(rows, lambda row: (row["lot_id"], row["slot_id"])).values()
    assignments = [
        {(row.pop("record_key"), row.pop("out_partition")) for row in group}
        for group in slot_groups
    ]
    assert len({key for [(key, _)] in assignments}) == len(slot_groups)
    assert {partition for [(_, partition)] in assignments} <= set(range(8))
    assert_same_rows(rows, query_duckdb(data_dir, ARRIVALS_SQL))
