"""Helpers for building test inputs and comparing results. All events built here are synthetic."""

import collections
import contextlib
import io
import json
import math
import os
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.schemas import INPUT_TABLE_SCHEMAS, LOG_RECORD_SCHEMA

START = datetime(2025, 3, 29, tzinfo=UTC)


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def uid(number):
    return str(uuid.UUID(int=number))


def make_wire_event(number=1, **overrides):
    """Build a valid wire-format event and apply any field overrides."""
    defaults = {
        "event_id": uid(number),
        "event_type": "ENTRY",
        "timestamp": START.isoformat(),
        "slot_id": "A1",
        "lot_id": "L1",
    }
    return defaults | overrides


def record(offset, payload, partition=0, log_time=START):
    """Build a log record, encoding a dict payload as JSON and a string as UTF-8."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return dict(
        zip(
            LOG_RECORD_SCHEMA.names, (partition, offset, log_time, payload), strict=True
        )
    )


def make_event_record(offset, event_type, time, slot="A1", lot="L1", log_time=None):
    """Build the log record for a valid event whose ID is derived from the offset."""
    payload = make_wire_event(
        offset,
        event_type=event_type,
        timestamp=time.isoformat(),
        slot_id=slot,
        lot_id=lot,
    )
    return record(offset, payload, log_time=log_time or time)


def event(number, event_type="ENTRY", time=START, slot="A1", lot="L1", created_at=None):
    """Build an event table row."""
    return {
        "event_id": uid(number),
        "slot_id": slot,
        "lot_id": lot,
        "event_type": event_type,
        "event_time": time,
        "created_at": created_at,
    }


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def uncommit_batch(batch_id, checkpoint):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (Path(checkpoint) / "commits" / name).unlink()


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return result.toArrow().to_pylist()


def collect_sorted_values(result, *columns):
    """Collect the given columns as a sorted list: scalars for one column, otherwise tuples."""
    rows = [tuple(row.values()) for row in collect_rows(result.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def plan_of(result):
    """Return the physical plan of a DataFrame as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


def group_rows(rows, key):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def query_duckdb(data_dir, query):
    """Run a DuckDB query over ``data_dir`` and return rows in the :func:`collect_rows` format."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        table = pa.table(connection.sql(query))
    timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(timestamp_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def assert_same_rows(actual, expected):
    """Assert rows match in any order, with identical column names and order and floats within 1e-9."""

    def sort_key(row):
        return [
            "" if isinstance(value, float) else str(value) for value in row.values()
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    actual_row[column], value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)
