"""Test log addressing and replaying a table as a stream. No broker is contacted."""

import json

import pytest

from kerbline.files import Folder
from kerbline.schemas import LOG_RECORD_SCHEMA
from kerbline.sources.replay import in_log_order, in_time_order, replayed
from kerbline.sources.tables import read_table
from tests.support import at, make_df, record, collect_sorted_values


@pytest.mark.parametrize("order", [in_log_order, in_time_order])
def test_replay_delivers_each_row_exactly_once_in_order(huge_spark, order):
    shuffled_offsets = [n * 37 % 100 for n in range(100)]
    cumulative_counts = []
    log_df = make_df(
        huge_spark,
        [record(n, "", n // 40, at(hours=n)) for n in shuffled_offsets],
        LOG_RECORD_SCHEMA,
    )
    with replayed(log_df, order(log_df)) as replay:
        while replay.deliver():
            delivered_offsets = collect_sorted_values(
                huge_spark.read.parquet(replay.path), "log_offset"
            )
            assert delivered_offsets == list(range(len(delivered_offsets)))
            cumulative_counts.append(len(delivered_offsets))
    assert not Folder(huge_spark, replay.path).exists()
    assert cumulative_counts == [33, 66, 100]
