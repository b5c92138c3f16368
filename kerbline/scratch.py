"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbline.files import Folder
from kerbline.session import is_local, session_defaults

_CACHE_REPARTITION_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# Without this, a small cached batch keeps every shuffle partition and produces many small files.
_CACHE_DEFAULTS = {_CACHE_REPARTITION_CONF: "true"}

_run_folders: dict[tuple[str, str], Folder] = {}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("short_lived", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, in a folder that ends with the application."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = Folder(spark, checkpoint_dir).make_temporary("kerbline")
    return (_run_folders[run_key] / f"{label}-{uuid.uuid4().hex[:12]}").path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a unique scratch folder and delete it when the context exits."""
    folder = Folder(spark, scratch_path(spark, label))
    try:
        yield folder
    finally:
        fs, hadoop_path = folder.resolve()
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to truncate its lineage."""
    spark = rows.sparkSession
    stack = _cleanup_stack.get()
    if stack is None:
        path = scratch_path(spark, "step")
    else:
        path = stack.enter_context(scratch_folder(spark, "step")).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote within this context.

    A streaming job would otherwise accumulate intermediate files from every micro-batch.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within this context. Lost cache blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    with session_defaults(rows.sparkSession, _CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def preserve_cached_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop :func:`cached` from coalescing partitions within this context.

    This lets grouped rows be joined without another shuffle.
    """
    return session_defaults(spark, {_CACHE_REPARTITION_CONF: "false"})


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
