"""Predict a vehicle's stay duration at arrival time.

Durations range from seconds to days, so the model uses a log scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, SECOND, timestamp_literal, local_hour
from kerbline.operators.joins import join_lookup
from kerbline.operators.register import with_time_zone
from kerbline.operators.rows import get_time_range
from kerbline.operators.slots import stays
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

HOLDOUT_PERIOD = 168 * HOUR

# (grouping keys, prior weight) from coarse to fine. Each group's median is shrunk towards the
# coarser estimate, with the prior weight measured in stays.
_GROUPS = ((["lot_id"], 3), (["lot_id", "part_of_day"], 25))
_HOURS_PER_DAYPART = 3


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stay durations for the last week's arrivals, training on earlier stays.

    The prediction is the median stay for the lot and local time of day. Sparse groups are shrunk
    towards the lot's median, which is in turn shrunk towards the global median.
    """
    events = read_table(spark, data_dir, "slot_events")
    cutoff = timestamp_literal(get_time_range(events).last - HOLDOUT_PERIOD)
    required_columns = [
        "entry_event_id",
        "lot_id",
        "started_at",
        "ended_at",
        "duration_us",
    ]
    closed_stays = stays(events).select(*required_columns).dropna()
    hour = local_hour("started_at", F.col("time_zone"))
    closed_stays = materialize(
        with_time_zone(
            closed_stays, read_table(spark, data_dir, "lots"), drawn_from=events
        ).select(
            "entry_event_id",
            "lot_id",
            "started_at",
            "ended_at",
            (F.col("duration_us") / SECOND).alias("actual_seconds"),
            F.floor(hour / _HOURS_PER_DAYPART).alias("part_of_day"),
        )
    )
    training = closed_stays.where(F.col("ended_at") < cutoff)
    holdout = closed_stays.where(F.col("started_at") >= cutoff)

    # Rounding bounds the distinct values that an exact median has to count.
    median = F.median(F.round(F.log1p("actual_seconds"), 2)).alias("median")
    model_keys = _GROUPS[-1][0]
    global_median = F.coalesce(training.agg(median).scalar(), F.lit(0.0))
    model = holdout.select(*model_keys).distinct().withColumn("typical", global_median)
    for keys, prior_weight in _GROUPS:
        group_stats = training.groupBy(*keys).agg(median, F.count("*").alias("n"))
        smoothed = (F.col("median") * F.col("n") + F.col("typical") * prior_weight) / (
            F.col("n") + prior_weight
        )
        model = model.join(group_stats, keys, "left").select(
            *model_keys, F.coalesce(smoothed, "typical").alias("typical")
        )
    return join_lookup(holdout, materialize(model), model_keys).select(
        "entry_event_id",
        "lot_id",
        "started_at",
        "actual_seconds",
        F.expm1("typical").alias("predicted_seconds"),
    )
