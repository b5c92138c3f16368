"""Versioned Parquet tables that are updated in atomic, numbered revisions.

Each revision is staged, then committed by a rename. Retrying a committed revision has no effect,
which gives Structured Streaming's at-least-once batches exactly-once semantics when the revision
number is the batch id. A table is therefore bound to one checkpoint and rejects any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.files import Folder
from kerbline.operators.joins import semi_join
from kerbline.operators.rows import last_per_key, create_empty_df
from kerbline.schemas import LONG, columns
from kerbline.storage.ownership import claim_ownership

REVISION = "revision"

# Upserts write a full snapshot at this revision interval, so readers can skip earlier revisions.
SNAPSHOT_EVERY = 32


class BatchTable:
    """An append-only table with one directory per revision."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema

    def revisions(self, before: int | None = None) -> list[int]:
        """List committed revisions in ascending order, optionally only those below ``before``."""
        return [
            n for n in self.folder.numbered(REVISION) if before is None or n < before
        ]

    def revision_folder(self, revision: int) -> Folder:
        """Return the directory that a revision is committed to."""
        return self.folder / f"{REVISION}={revision}"

    def append(self, rows: DataFrame, revision: int) -> None:
        """Commit ``rows`` as the given revision, unless it already exists."""
        claim_ownership(self.folder)
        target_dir = self.revision_folder(revision)
        if target_dir.exists():
            # Evaluate the batch anyway: a stateful query saves state only when it is computed.
            rows.write.format("noop").mode("append").save()
            return
        staging_dir = self.folder.staging()
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        rows.select(*typed_cols).write.parquet(staging_dir.path)
        staging_dir.move_to(target_dir)

    def read(self) -> DataFrame:
        """Read the rows of all revisions."""
        return self.read_revisions(self.revisions()).drop(REVISION)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest revision, or the latest one below ``before`` if given."""
        return self.read_revisions(self.revisions(before)[-1:]).drop(REVISION)

    def read_revisions(self, revisions: Sequence[int]) -> DataFrame:
        """Read the given revisions, including the ``revision`` column."""
        spark = self.folder.spark
        schema = columns(self.schema, **{REVISION: LONG})
        if not revisions:
            return create_empty_df(spark, schema)
        paths = [self.revision_folder(revision).path for revision in revisions]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class UpsertTable:
    """A merge-on-read table with one current row per non-null key.

    An upsert writes only the changed rows, and readers select each key's latest revision.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.changes = BatchTable(spark, path, schema)
        self.key = list(key)

    def next_revision(self) -> int:
        """Return the next revision number, or 0 if the table has never been written to."""
        return max(self.changes.revisions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to revision ``before`` if given."""
        return self._current(before, wanted=None)

    def lookup(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but only for the keys that occur in ``rows``."""
        return self._current(before, wanted=rows.select(*self.key))

    def keys_that_may_meet(
        self, condition: Column, before: int | None = None
    ) -> DataFrame:
        """Return keys matching ``condition`` without a shuffle. Outdated rows may also match."""
        rows = self.changes.read_revisions(self._live_revisions(before))
        return rows.where(condition).select(*self.key)

    def upsert(self, rows: DataFrame, revision: int | None = None) -> None:
        """Upsert ``rows``, one per key, as the given revision (the next one by default)."""
        revision = self.next_revision() if revision is None else revision
        if revision and revision % SNAPSHOT_EVERY == 0:
            updates_df = rows.select(*self.changes.schema.names).withColumn(
                "_new", F.lit(True)
            )
            stored_df = self.read(before=revision).withColumn("_new", F.lit(False))
            rows = last_per_key(updates_df.unionByName(stored_df), self.key, ["_new"])
        self.changes.append(rows, revision)

    def superseded(self) -> list[str]:
        """List paths for manual cleanup that neither readers nor a retry of the last write need."""
        revisions = self.changes.revisions()
        min_required_revision = _latest_snapshot_revision(revisions[:-1])
        return [
            self.changes.revision_folder(n).path
            for n in revisions
            if n < min_required_revision
        ]

    def add(self, increments_df: DataFrame, revision: int) -> None:
        """Add each non-key column of ``increments_df`` to its stored value (0 for a new key)."""
        value_cols = [name for name in increments_df.columns if name not in self.key]
        renamed_df = increments_df.withColumnsRenamed(
            {name: f"_more_{name}" for name in value_cols}
        )
        sum_exprs = {
            name: F.coalesce(name, F.lit(0)) + F.col(f"_more_{name}")
            for name in value_cols
        }
        stored_df = self.lookup(increments_df, before=revision)
        self.upsert(
            renamed_df.join(stored_df, self.key, "left").withColumns(sum_exprs),
            revision,
        )

    def _live_revisions(self, before: int | None) -> list[int]:
        revisions = self.changes.revisions(before)
        snapshot_revision = _latest_snapshot_revision(revisions)
        return [n for n in revisions if n >= snapshot_revision]

    def _current(self, before: int | None, wanted: DataFrame | None) -> DataFrame:
        revisions = self._live_revisions(before)
        rows = self.changes.read_revisions(revisions)
        if revisions and wanted is not None:
            rows = semi_join(rows, wanted)
        if len(revisions) > 1:
            rows = last_per_key(rows, self.key, [REVISION])
        return rows.drop(REVISION)


def _latest_snapshot_revision(revisions: Sequence[int]) -> int:
    return max((n for n in revisions if n % SNAPSHOT_EVERY == 0), default=0)
