"""Tests for idempotent and interrupted table writes, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbline.parallel import run_concurrently
from kerbline.schemas import (
    LOG_RECORD_SCHEMA,
    LONG,
    STORED_EVENT_SCHEMA,
    STRING,
    columns,
)
from kerbline.scratch import cached, materialize, scratch_path, short_lived_steps
from kerbline.storage import event_table, id_index, revised
from kerbline.storage.event_table import EventTable, RewriteError
from kerbline.storage.keyed import record_table, write_by_day
from kerbline.storage.revised import BatchTable, UpsertTable
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    record,
    collect_rows,
    uid,
    collect_sorted_values,
)

COUNTER_SCHEMA = columns(name=STRING, value=LONG)


def events(spark, *rows):
    return make_df(spark, list(rows), STORED_EVENT_SCHEMA)


def make_counters_df(spark, **values):
    return make_df(
        spark,
        [{"name": name, "value": value} for name, value in values.items()],
        COUNTER_SCHEMA,
    )


def test_read_raises_when_table_is_missing(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_raises_when_path_contains_other_files(spark, table):
    events(spark, event(1)).write.parquet(table.folder.path)
    with pytest.raises(FileExistsError):
        table.create()


def test_create_is_noop_when_table_exists(spark, table):
    table.create(events(spark, event(1)))
    table.create(events(spark, event(2)))
    assert collect_rows(table.read()) == [event(1)]


def test_insert_deduplicates_ids_across_partitions_after_rewrite(spark, table):
    table.create(events(spark, event(1)))
    table.rewrite()
    table.insert_absent(events(spark, event(1, "EXIT", at(days=-30)), event(2)))
    assert_same_rows(collect_rows(table.read()), [event(1), event(2)])
    assert [Path(path).name for path in table.superseded()] == ["generation=0"]


def test_batch_too_large_to_broadcast_is_checked_against_id_index(huge_spark, tmp_path):
    table = EventTable(huge_spark, tmp_path / "it's 100% odd")
    table.create(events(huge_spark, *map(event, range(4500))))
    table.insert_absent(events(huge_spark, event(4500)))
    new_events_df = table.absent(events(huge_spark, *map(event, range(3500, 4502))))
    assert collect_rows(new_events_df) == [event(4501)]


def test_small_batch_scans_only_index_buckets_containing_duplicates(
    huge_spark, tmp_path
):
    table = EventTable(huge_spark, tmp_path)
    table.create(events(huge_spark, *map(event, range(2000))))
    new_events_df = table.absent(events(huge_spark, *map(event, range(1999, 2030))))
    assert len(list(tmp_path.glob("*/ids/buckets=*/*/*.parquet"))) == 20
    assert len(new_events_df.inputFiles()) <= 2
    assert collect_sorted_values(new_events_df, "event_id") == list(
        map(uid, range(2000, 2030))
    )


def test_batch_spanning_all_buckets_skips_bloom_filter(
    huge_spark, tmp_path, monkeypatch
):
    table = EventTable(huge_spark, tmp_path)
    table.create(events(huge_spark, *map(event, range(150))))
    monkeypatch.setattr(
        id_index.BloomFilter, "probe", lambda *_: pytest.fail("filter was probed")
    )
    new_events_df = table.absent(events(huge_spark, *map(event, range(100, 5000))))
    assert collect_sorted_values(new_events_df, "event_id") == list(
        map(uid, range(150, 5000))
    )


@pytest.mark.parametrize("named, used", [(None, ".zstd"), ("snappy", ".snappy")])
def test_events_and_ids_use_session_codec_or_default_to_zstd(
    spark, tmp_path, named, used
):
    session = spark.newSession()
    if named:
        session.conf.set("spark.sql.parquet.compression.codec", named)
    table = EventTable(session, tmp_path)
    table.create(events(session, event(1)))
    table.append(events(session, event(2)))
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {used}


def test_inserts_are_indexed_incrementally_after_failed_write(
    spark, table, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    monkeypatch.setattr(id_index, "PART_FILES", 1)
    table.create()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(id_index.Folder, "move_to", raise_storage_error)
        table.insert_absent(events(spark, event(0)))
    for number in range(1, 10):
        table.append(events(spark, event(number)))
    new_events_df = table.absent(events(spark, *map(event, range(11))))
    assert {Path(file).parents[1].name for file in new_events_df.inputFiles()} == {
        "until=8",
        "until=9",
    }
    assert collect_rows(new_events_df) == [event(10)]
    table.rewrite(keep=lambda df: df.limit(0))
    assert collect_rows(table.absent(events(spark, *map(event, range(11))))) == [
        event(10)
    ]


def test_rewrite_aborts_on_row_loss(spark, table, monkeypatch):
    def write_truncated(df, path, date):
        write_by_day(df.limit(1), path, date)

    table.create(events(spark, event(1), event(2)))
    monkeypatch.setattr(event_table, "write_by_day", write_truncated)
    with pytest.raises(RewriteError, match="differ"):
        table.rewrite()
    assert_same_rows(collect_rows(table.read()), [event(1), event(2)])


def test_rewrite_aborts_on_concurrent_insert(spark, table, monkeypatch):
    def write_with_concurrent_insert(df, path, date):
        write_by_day(df, path, date)
        table.insert_absent(events(spark, event(2)))

    table.create(events(spark, event(1)))
    monkeypatch.setattr(event_table, "write_by_day", write_with_concurrent_insert)
    with pytest.raises(RewriteError, match="Another job"):
        table.rewrite()
    assert collect_sorted_values(table.read(), "event_id") == [uid(1), uid(2)]


def test_daily_table_deduplicates_keys_and_prunes_partitions(spark, tmp_path):
    table = record_table(spark, tmp_path / "records", LOG_RECORD_SCHEMA)
    first, second, third = (record(n, "x", log_time=at(days=n)) for n in range(3))
    table.insert_absent(make_df(spark, [first, second], LOG_RECORD_SCHEMA))
    overlapping_df = make_df(spark, [second, third], LOG_RECORD_SCHEMA)
    assert collect_sorted_values(
        table.candidates_for(overlapping_df), "log_offset"
    ) == [1]
    table.insert_absent(overlapping_df)
    assert collect_sorted_values(table.read(), "log_offset") == [0, 1, 2]
    nonadjacent_days_df = make_df(spark, [first, third], LOG_RECORD_SCHEMA)
    assert collect_sorted_values(
        table.candidates_for(nonadjacent_days_df), "log_offset"
    ) == [0, 2]


def test_revision_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "batches", COUNTER_SCHEMA)
    fail_on_last_row_expr = "IF(id = 3, raise_error('disk full'), id) AS value"
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(4, numPartitions=4).selectExpr(
                "'x' AS name", fail_on_last_row_expr
            ),
            0,
        )
    assert collect_rows(table.read()) == []
    table.append(make_counters_df(spark, a=1), 0)
    table.append(make_counters_df(spark, a=2), 0)
    assert collect_sorted_values(table.read(), "name", "value") == [("a", 1)]


def test_upserts_persist_across_snapshots_and_replayed_revisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised, "SNAPSHOT_EVERY", 2)
    totals = UpsertTable(spark, tmp_path / "totals", COUNTER_SCHEMA, ["name"])
    totals.upsert(make_counters_df(spark, a=1, quiet=7))
    for revision in (1, 1, 2, 2):
        totals.add(make_counters_df(spark, a=10, b=1), revision)
    assert totals.superseded() == []
    totals.upsert(make_counters_df(spark, b=0))

    assert collect_sorted_values(totals.read(), "name", "value") == [
        ("a", 21),
        ("b", 0),
        ("quiet", 7),
    ]
    assert collect_sorted_values(
        totals.lookup(make_counters_df(spark, a=0), before=2), "value"
    ) == [11]
    assert [Path(path).name for path in totals.superseded()] == [
        "revision=0",
        "revision=1",
    ]
    live_files = totals.read().inputFiles()
    assert not any(
        superseded_path in file
        for superseded_path in totals.superseded()
        for file in live_files
    )


def test_small_cached_result_coalesces_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    with cached(
        session.range(1000).selectExpr("id % 500 AS n").distinct()
    ) as numbers_df:
        assert len(materialize(numbers_df).inputFiles()) == 1
    assert not numbers_df.is_cached


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert tmp_path in Path(scratch_path(session, "step")).parents


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_scratch_cleanup_deletes_only_files_materialized_in_scope(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    file_before = write_scratch_file()
    with short_lived_steps():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    file_after = write_scratch_file()
    assert [file.exists() for file in (file_before, *scoped_files, file_after)] == [
        True,
        False,
        False,
        True,
    ]
