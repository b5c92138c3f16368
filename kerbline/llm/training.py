"""Held-out folds and size-limited training samples for the classifiers."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.texts import text_or_empty
from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize


class SampleLimits(NamedTuple):
    """Limits a training sample to ``rows`` untruncated texts of at most ``text_bytes`` each.

    If set, ``per_label`` caps the rows for each label, and labels are sampled round-robin.
    """

    rows: int = 4000
    text_bytes: int = 2**15
    per_label: int | None = None


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    The result is false for a null id.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample documents by a hash of their id and return ``text`` and ``label`` in hash order.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. Ids are sampled
    first, so the corpus text is not shuffled and only sampled texts leave the executors.
    """
    id_hash = F.xxhash64("doc_id")
    labelled = labels.select("doc_id", "label").dropna()
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    if limits.per_label is None:
        with_counts = labelled.withColumn("count", F.lit(max(labelled.count(), 1)))
        ordered = _prefilter_sample(with_counts, id_hash, limits.rows).orderBy(
            id_hash, "label"
        )
    else:
        rank = F.row_number().over(Window.partitionBy("label").orderBy(id_hash))
        with_counts = join_lookup(
            labelled, materialize(labelled.groupBy("label").count()), ["label"]
        )
        ranked = _prefilter_sample(with_counts, id_hash, limits.per_label).withColumn(
            "turn", rank
        )
        ordered = ranked.where(F.col("turn") <= limits.per_label).orderBy(
            "turn", "label"
        )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    selected = texts.join(F.broadcast(ordered.limit(limits.rows)), "doc_id")
    within_limit = selected.where(F.octet_length("text") <= limits.text_bytes)
    # Deduplicate so that repeated ids cannot push the sample over the row limit.
    sample = within_limit.groupBy(id_hash.alias("draw"), "label").agg(
        F.min("text").alias("text")
    )
    return sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])


def _prefilter_sample(df: DataFrame, id_hash: Column, sample_size: int) -> DataFrame:
    """Keep the rows with the lowest hashes, about ``2 * sample_size`` per group of ``count`` rows.

    Ranking all rows would gather the top rows from every task, a cost that grows with the table.
    """
    return df.where(id_hash / 2.0**64 + 0.5 <= (2 * sample_size + 50) / F.col("count"))
