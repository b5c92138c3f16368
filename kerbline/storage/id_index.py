"""The id index of one event table generation, laid out to minimize the ids scanned per batch.

    ids/             the initial run: the ids that the generation was created with
    recent/part=N/   inserted rows; only the last part is open, and it is scanned directly
    runs/until=N/    a run with the ids of the K parts before N, where K is the largest power of
                     eight that divides N

The insert that fills a part also indexes it, and eight runs of the same size are merged into one,
so the run count grows logarithmically with the inserts. Each run is hash-bucketed by id, along
with its Bloom filter. A lookup reads the filter blocks of the buckets that its ids hash to, then
scans only the buckets with a possible match. If a batch is so large that false positives alone
would hit nearly every bucket, it does a full scan instead. Ids are never removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.files import Folder
from kerbline.operators.joins import semi_join
from kerbline.operators.key_filter import (
    BLOCK_COLUMNS,
    FALSE_POSITIVE_RATE,
    BloomFilter,
    get_block_index,
    get_block_count,
)
from kerbline.operators.rows import create_empty_df
from kerbline.schemas import LONG, STRING, columns
from kerbline.session import create_compressed_writer, get_ids_per_bucket

# A part is full once it reaches this file count or size in bytes.
PART_FILES, PART_BYTES = 64, 2**26

_RUNS_PER_MERGE = 8
_MAX_BUCKETS = 100_000
# At this many false positives per bucket, the Bloom filter prunes only about 5% of buckets.
_MAX_FALSE_POSITIVES = 3
_ID_SCHEMA = columns(event_id=STRING)
_BLOCK_SCHEMA = columns(**dict.fromkeys(BLOCK_COLUMNS, LONG))


class IdIndex:
    """An index of all ids in a generation, including those of expired rows."""

    def __init__(self, generation_dir: Folder) -> None:
        self._first = _Run(generation_dir / "ids")
        self._recent = generation_dir / "recent"
        self._runs = generation_dir / "runs"

    def begin(self, ids: DataFrame) -> None:
        """Write a new generation's initial ``event_id`` values, which must be distinct."""
        self._first.write(ids)

    def open_part(self) -> Folder:
        """Return the directory that new rows are appended to."""
        return self._recent / f"part={self._indexed_parts()}"

    def catch_up(self) -> None:
        """Index the open part if it is full. If interrupted, the part stays open."""
        file_count, size_bytes = self.open_part().usage()
        if file_count >= PART_FILES or size_bytes >= PART_BYTES:
            until = self._indexed_parts() + 1
            staging_dir = self._runs.staging()
            part_names = [f"part={n}" for n in range(until - _merge_span(until), until)]
            _Run(staging_dir).write(_read(self._recent, part_names, _ID_SCHEMA))
            staging_dir.move_to(self._runs / f"until={until}")

    def is_empty(self) -> bool:
        """Return whether nothing has been written yet."""
        return not (self._live_runs() or self._unindexed())

    def read(self) -> DataFrame:
        """Read all ids."""
        ids = _read(self._recent, self._unindexed(), _ID_SCHEMA)
        for run in self._live_runs():
            ids = ids.union(run.read())
        return ids

    def around(self, wanted: DataFrame) -> DataFrame:
        """Read candidate matches: a superset of the stored ids that also occur in ``wanted``."""
        ids = _read(self._recent, self._unindexed(), _ID_SCHEMA)
        for run in self._live_runs():
            ids = ids.union(run.around(wanted.select(*_ID_SCHEMA.names)))
        return ids

    def _indexed_parts(self) -> int:
        return max(self._runs.numbered("until"), default=0)

    def _unindexed(self) -> list[str]:
        indexed_parts = {f"part={n}" for n in range(self._indexed_parts())}
        return [name for name in self._recent.names() if name not in indexed_parts]

    def _live_runs(self) -> list["_Run"]:
        runs = [self._first] if self._first.folder.exists() else []
        until = self._indexed_parts()
        while until:
            runs.append(_Run(self._runs / f"until={until}"))
            until -= _merge_span(until)
        return runs


class _Run:
    """An index segment: ids in ``buckets=K`` and, if K > 1, a Bloom filter in ``blocks=M``."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def write(self, ids: DataFrame) -> None:
        id_count = ids.count()
        bucket_count = min(
            -(-id_count // get_ids_per_bucket(self.folder.spark)), _MAX_BUCKETS
        )
        if bucket_count == 1:
            create_compressed_writer(ids).parquet((self.folder / "buckets=1").path)
        elif bucket_count:
            self._deal(
                ids,
                get_block_index(_ID_SCHEMA.names, get_block_count(id_count)),
                bucket_count,
                f"buckets={bucket_count}",
            )
            # Each block's ids are now in one file, so they aggregate to one row before any shuffle.
            bloom_filter = BloomFilter.of(self.read(), id_count)
            self._deal(
                bloom_filter.blocks,
                F.col("block"),
                bucket_count,
                f"blocks={bloom_filter.block_count}",
            )

    def read(self) -> DataFrame:
        return _read(self.folder, self.folder.names("buckets=*"), _ID_SCHEMA)

    def around(self, wanted: DataFrame) -> DataFrame:
        if not (block_counts := self.folder.numbered("blocks")):
            return self.read()
        [block_count], [bucket_count] = block_counts, self.folder.numbered("buckets")
        if wanted.count() * FALSE_POSITIVE_RATE >= _MAX_FALSE_POSITIVES * bucket_count:
            return self.read()
        block: Column = get_block_index(_ID_SCHEMA.names, block_count).alias("block")

        def read_matching_buckets(
            ids: DataFrame, base_dir: Folder, schema: StructType
        ) -> DataFrame:
            # Collects at most _MAX_BUCKETS rows.
            bucket_names = {
                f"bucket={n}"
                for (n,) in ids.select(block % bucket_count).distinct().collect()
            }
            return _read(
                base_dir,
                [name for name in base_dir.names() if name in bucket_names],
                schema,
            )

        blocks_df = read_matching_buckets(
            wanted, self.folder / f"blocks={block_count}", _BLOCK_SCHEMA
        )
        bloom_filter = BloomFilter(
            semi_join(blocks_df, wanted.select(block)), block_count, _ID_SCHEMA.names
        )
        candidates_df = bloom_filter.probe(wanted).where("maybe_present")
        return read_matching_buckets(
            candidates_df, self.folder / f"buckets={bucket_count}", _ID_SCHEMA
        )

    def _deal(
        self, rows: DataFrame, block: Column, bucket_count: int, name: str
    ) -> None:
        bucketed_df = rows.withColumn("bucket", block % bucket_count).repartition(
            bucket_count, "bucket"
        )
        create_compressed_writer(bucketed_df).partitionBy("bucket").parquet(
            (self.folder / name).path
        )


def _merge_span(until: int) -> int:
    return (
        1
        if until % _RUNS_PER_MERGE
        else _RUNS_PER_MERGE * _merge_span(until // _RUNS_PER_MERGE)
    )


def _read(base_dir: Folder, subdirs: list[str], schema: StructType) -> DataFrame:
    if not subdirs:
        return create_empty_df(base_dir.spark, schema)
    paths = [(base_dir / name).path for name in subdirs]
    return base_dir.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
