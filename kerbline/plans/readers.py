"""Consumer group monitoring: current lag, lag history and offset rewinds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import micros_between, utc_hour
from kerbline.operators.commits import POSITION, current_positions, unread_from
from kerbline.operators.joins import join_lookup
from kerbline.operators.ordering import OrderedRows, previous
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

GROUP_PARTITION_KEY = ["group_id", "log_partition"]


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread records per consumer group and partition.

    If a group has no committed offset for a partition, all of its records count as unread.
    ``fell_off`` flags a committed offset below the log's earliest retained offset.
    """
    log = read_table(spark, data_dir, "event_log")
    offsets = materialize(
        current_positions(read_table(spark, data_dir, "group_offsets"))
    )
    partition_stats = materialize(
        log.groupBy("log_partition").agg(
            F.min("log_offset").alias("first_offset"),
            (F.max("log_offset") + 1).alias("end_offset"),
            F.count("*").alias("records"),
            F.min("log_time").alias("oldest"),
        )
    )
    # Every group subscribes to the whole topic, whose partition IDs fit in a single array.
    partition_ids = partition_stats.agg(F.collect_list("log_partition")).scalar()
    subscribers = (
        offsets.select("group_id").distinct().withColumn("topic", partition_ids)
    )
    next_offset = F.col("next_offset")
    return (
        subscribers.select("group_id", F.explode("topic").alias("log_partition"))
        .join(partition_stats, "log_partition")
        .join(
            offsets.join(unread_from(log, offsets), POSITION),
            GROUP_PARTITION_KEY,
            "left",
        )
        .select(
            *GROUP_PARTITION_KEY,
            next_offset,
            "end_offset",
            F.coalesce("unread_records", "records").alias("unread_records"),
            F.nvl2(next_offset, "oldest_unread", "oldest").alias("oldest_unread"),
            F.coalesce(next_offset < F.col("first_offset"), F.lit(False)).alias(
                "fell_off"
            ),
        )
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the time lag at each commit by consumer group, partition and hour.

    Lag is the age, at commit time, of the oldest record at or above the committed offset.
    A commit counts as ``caught_up`` if no such record existed yet.
    """
    commits = _read_commits(spark, data_dir)
    backlog = materialize(
        unread_from(read_table(spark, data_dir, "event_log"), commits)
    )
    lag_us = F.greatest(micros_between("oldest_unread", "committed_at"), F.lit(0))
    return (
        join_lookup(commits, backlog, POSITION)
        .groupBy(*GROUP_PARTITION_KEY, utc_hour("committed_at").alias("hour_start"))
        .agg(
            F.count("*").alias("commits"),
            F.count_if(lag_us == 0).alias("caught_up"),
            F.max(lag_us).alias("most_behind_us"),
            F.max_by(lag_us, "committed_at").alias("last_behind_us"),
        )
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits that moved a group's offset backwards, with the number of records replayed."""
    rewinds = materialize(
        OrderedRows.of(
            _read_commits(spark, data_dir), GROUP_PARTITION_KEY, ["committed_at"]
        )
        .scan(from_offset=previous("next_offset"))
        .to_frame()
        .where(F.col("next_offset") < F.col("from_offset"))
        .select(
            *GROUP_PARTITION_KEY,
            "committed_at",
            "from_offset",
            F.col("next_offset").alias("to_offset"),
        )
    )
    offset_bounds = rewinds.withColumn(
        "next_offset", F.explode(F.array("from_offset", "to_offset"))
    )
    backlog = materialize(
        unread_from(read_table(spark, data_dir, "event_log"), offset_bounds)
    )
    return (
        join_lookup(offset_bounds, backlog, POSITION)
        .groupBy(*rewinds.columns)
        .agg(
            (F.max("unread_records") - F.min("unread_records")).alias("reread_records")
        )
    )


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate commits, keeping the highest offset per group, partition and time."""
    grouped_commits = read_table(spark, data_dir, "group_offsets").groupBy(
        *GROUP_PARTITION_KEY, "committed_at"
    )
    return materialize(grouped_commits.agg(F.max("next_offset").alias("next_offset")))
