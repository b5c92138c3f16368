"""Append-only event table stored as Parquet.

    generation=N/history/             rows loaded when the table was created
    generation=N/days/event_date=D/   compacted rows, partitioned by event date
    generation=N/recent/              newly inserted rows, with their log position if any
    generation=N/ids/, runs/          index of all event IDs, including those of expired rows

Only the latest generation is active. Compaction and retention write the next generation alongside
it, so an interrupted rewrite leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbline.files import Folder
from kerbline.functions.times import utc_date
from kerbline.operators.joins import anti_join
from kerbline.operators.rows import create_empty_df
from kerbline.parallel import run_concurrently
from kerbline.schemas import (
    DATE,
    TIMESTAMP,
    LOG_POSITION_SCHEMA,
    STORED_EVENT_SCHEMA,
    columns,
)
from kerbline.scratch import cached, materialize
from kerbline.session import create_compressed_writer
from kerbline.storage.id_index import IdIndex
from kerbline.storage.keyed import record_table, write_by_day

_GENERATION = "generation"
_INSERTED_EVENT_SCHEMA = columns(STORED_EVENT_SCHEMA, LOG_POSITION_SCHEMA)


class EventStore(Protocol):
    """Event storage interface used by ingestion and corrections."""

    stores_nul: bool

    def create(self) -> None:
        """Create the table if it does not exist."""

    def absent(self, events: DataFrame) -> DataFrame:
        """Return the events whose ID has never been stored. Expects one row per ID."""

    def append(self, events: DataFrame) -> None:
        """Append events whose IDs are known to be new."""

    def insert_absent(self, events: DataFrame) -> None:
        """Insert events with new IDs, never updating existing rows. Expects one row per ID."""


class RewriteError(RuntimeError):
    """Raised when a rewrite does not contain the expected rows and is not committed."""


class EventTable:
    """The six-column event table, keyed by ``event_id``."""

    stores_nul = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @property
    def recent_path(self) -> str:
        """The target directory for the next append."""
        return self._index().open_part().path

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.folder.numbered(_GENERATION))

    def create(self, history: DataFrame | None = None) -> None:
        """Create the table if missing, either empty or from ``history`` (IDs must be unique)."""
        if self.exists():
            return
        if self.folder.has_files():
            raise FileExistsError(
                f"{self.folder.path} holds files that a new event table would hide; "
                "import them into a table in another folder."
            )
        history = (
            create_empty_df(self.spark, STORED_EVENT_SCHEMA)
            if history is None
            else history
        )
        initial_df = history.select(*STORED_EVENT_SCHEMA.names)
        staging_dir = self._stage()
        run_concurrently(
            self.spark,
            lambda: create_compressed_writer(initial_df)
            .mode("append")
            .parquet((staging_dir / "history").path),
            lambda: IdIndex(staging_dir).begin(initial_df.select("event_id")),
        )
        staging_dir.move_to(self._generation(0))

    def read(self) -> DataFrame:
        """Read all stored events."""
        return self.read_annotated().select(*STORED_EVENT_SCHEMA.names)

    def read_annotated(self) -> DataFrame:
        """Read all stored events with metadata columns derived from the storage layout.

        Filtering on ``event_date`` prunes compacted partitions. ``is_new`` flags the rows
        inserted since the table was created or last rewritten.
        """
        return self._read(self._live())

    def read_new(self) -> DataFrame:
        """Read the rows inserted since the last rewrite, with their source log positions."""
        recent_dir = self._live() / "recent"
        return self.spark.read.schema(_INSERTED_EVENT_SCHEMA).parquet(
            recent_dir.path, recursiveFileLookup=True
        )

    def stream_inserts(self) -> DataFrame:
        """Stream the rows inserted into any retained generation, emitting each row once."""
        reader = self.spark.readStream.schema(STORED_EVENT_SCHEMA)
        return reader.parquet(self._all_inserts(), recursiveFileLookup=True)

    def read_unstreamed(self) -> DataFrame:
        """Read the stored events that a new :meth:`stream_inserts` stream would not emit."""
        reader = self.spark.read.schema(STORED_EVENT_SCHEMA)
        inserts_df = reader.parquet(self._all_inserts(), recursiveFileLookup=True)
        base_df = (
            self.read_annotated()
            .where(~F.col("is_new"))
            .select(*STORED_EVENT_SCHEMA.names)
        )
        return base_df.join(inserts_df, "event_id", "left_anti")

    def absent(self, events: DataFrame) -> DataFrame:
        """Return the events whose ID has never been stored. Expects one row per ID.

        A duplicate ID can have any event time, so the index is searched by ID, never by date.
        """
        return anti_join(events, ["event_id"], self._index().around(events))

    def append(self, events: DataFrame) -> None:
        """Append events whose IDs are known to be new."""
        index = self._index()
        position_cols = [
            name for name in LOG_POSITION_SCHEMA.names if name in events.columns
        ]
        writer = create_compressed_writer(
            events.select(*STORED_EVENT_SCHEMA.names, *position_cols)
        )
        writer.mode("append").parquet(index.open_part().path)
        index.catch_up()

    def insert_absent(self, events: DataFrame) -> None:
        """Insert the events whose ID is not yet stored. Expects one row per ID."""
        if self._index().is_empty():
            self.append(events)
            return
        with cached(events):
            self.append(self.absent(events))

    def rewrite(
        self, keep: Callable[[DataFrame], DataFrame] = lambda events: events
    ) -> None:
        """Compact the events selected by ``keep`` into a few files per event date partition.

        IDs of dropped events are still rejected as duplicates. The new files are read back and
        validated against the retained events before being committed. The old files remain for
        active readers; :meth:`superseded` lists them.
        """
        generation_number = self._live_number()
        current_dir = self._generation(generation_number)
        staging_dir = self._stage()
        stored_df = self._read(current_dir).drop("is_new")
        retained_df = keep(stored_df)
        ids_df = IdIndex(current_dir).read()
        expected_fingerprint, *_ = run_concurrently(
            self.spark,
            lambda: _fingerprint(retained_df),
            lambda: write_by_day(
                retained_df, (staging_dir / "days").path, "event_date"
            ),
            lambda: IdIndex(staging_dir).begin(ids_df),
        )
        if _fingerprint(self._read(staging_dir)) != expected_fingerprint:
            raise RewriteError(
                f"The rows written to {staging_dir.path} differ from those to be kept."
            )
        if self.read().count() != stored_df.count():
            raise RewriteError(
                f"Another job wrote to {self.folder.path} during the rewrite."
            )
        staging_dir.move_to(self._generation(generation_number + 1))

    def superseded(self) -> list[str]:
        """List earlier generation directories, which can be deleted once no job reads them."""
        return [
            self._generation(n).path for n in self.folder.numbered(_GENERATION)[:-1]
        ]

    def _stage(self) -> Folder:
        staging_dir = self.folder.staging()
        for subdir in ("history", "recent", "days"):
            (staging_dir / subdir).make()
        return staging_dir

    def _read(self, generation: Folder) -> DataFrame:
        partitioned_reader = self.spark.read.schema(
            columns(STORED_EVENT_SCHEMA, event_date=DATE)
        )
        compacted_df = partitioned_reader.parquet((generation / "days").path)
        base_df = compacted_df.unionByName(self._read_unsorted(generation / "history"))
        return base_df.withColumn("is_new", F.lit(False)).unionByName(
            self._read_unsorted(generation / "recent").withColumn("is_new", F.lit(True))
        )

    def _read_unsorted(self, subdir: Folder) -> DataFrame:
        df = self.spark.read.schema(STORED_EVENT_SCHEMA).parquet(
            subdir.path, recursiveFileLookup=True
        )
        return df.withColumn("event_date", utc_date("event_time"))

    def _index(self) -> IdIndex:
        return IdIndex(self._live())

    def _all_inserts(self) -> str:
        return f"{self.folder.path}/{_GENERATION}=*/recent"

    def _generation(self, number: int) -> Folder:
        return self.folder / f"{_GENERATION}={number}"

    def _live(self) -> Folder:
        return self._generation(self._live_number())

    def _live_number(self) -> int:
        generations = self.folder.numbered(_GENERATION)
        if not generations:
            raise FileNotFoundError(f"There is no event table at {self.folder.path}.")
        return generations[-1]


class LineageTrackingStore:
    """Event store wrapper that tracks the source log record of each insert in ``origins``."""

    def __init__(
        self, spark: SparkSession, store: EventStore, origins_path: str
    ) -> None:
        self.origins = record_table(
            spark, origins_path, columns(LOG_POSITION_SCHEMA, log_time=TIMESTAMP)
        )
        self.stores_nul = store.stores_nul
        self._store = store

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._store.create()

    def absent(self, events: DataFrame) -> DataFrame:
        """Return the events whose ID has never been stored. Expects one row per ID."""
        return self._store.absent(events)

    def append(self, events: DataFrame) -> None:
        """Append new events, which must include their log position and log time."""
        # Write lineage first: once the events are stored, a retry would skip them as duplicates.
        self.origins.insert_absent(events)
        self._store.append(events)

    def insert_absent(self, events: DataFrame) -> None:
        """Insert the events whose ID is not yet stored. Expects one row per ID."""
        with cached(events):
            self.append(materialize(self.absent(events)))


def _fingerprint(events: DataFrame) -> Row:
    """Compute the row count and an order-independent checksum over all six columns."""
    checksum = F.sum(F.xxhash64(*STORED_EVENT_SCHEMA.names).cast("decimal(20,0)"))
    return events.agg(F.count("*"), checksum).first()
