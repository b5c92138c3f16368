"""Forecast lot occupancy hours ahead with a Markov chain, or a week ahead from weekly seasonality.

Both models sample each lot hourly, so the time range bounds the row count of even the largest lot.
Consecutive unchanged hours are merged into one interval, which keeps long idle periods cheap.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, local_hour, local_weekday, period_start
from kerbline.operators.occupancy import build_hourly_intervals
from kerbline.operators.register import get_lot_capacities, with_time_zone
from kerbline.operators.rows import get_time_range
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

OUTLOOK_HOURS = 6
HOURS_PER_WEEK = 168
FORECAST_HOURS = HOURS_PER_WEEK

# Prior weights, in pseudo-observations, for shrinking each seasonal mean towards the next coarser
# level. Each weekday is observed only once a week, so it gets the strongest shrinkage.
_HOUR_PRIOR = 1
_DAY_TYPE_PRIOR = 1
_WEEKDAY_PRIOR = 12
_DAY_TYPES = ((1, 2, 3, 4, 5), (6, 7))


def fit_markov_chains(intervals: DataFrame) -> DataFrame:
    """Fit an occupancy Markov chain per lot from the output of :func:`build_hourly_intervals`.

    Returns one row per lot with its ``latest`` occupancy and a ``chain`` mapping each occupancy to
    its successors and transition counts. A chain has at most one transition per hour of history.
    """
    successor = F.lead("occupied").over(Window.partitionBy("lot_id").orderBy("start"))
    unchanged_hours = F.col("stop") - F.col("start") - 1
    self_transition = F.struct(
        F.col("occupied").alias("successor"), unchanged_hours.alias("times")
    )
    next_transition = F.struct("successor", F.lit(1).alias("times"))
    is_latest = F.col("successor").isNull()
    return (
        intervals.withColumn("successor", successor)
        .select(
            "lot_id", "occupied", F.inline(F.array(self_transition, next_transition))
        )
        .where(F.col("times") > 0)
        .groupBy("lot_id", "occupied", "successor")
        .agg(F.sum("times").alias("times"))
        .groupBy("lot_id", "occupied")
        .agg(
            F.collect_list(F.when(~is_latest, F.struct("successor", "times"))).alias(
                "moves"
            ),
            F.max(F.when(is_latest, F.col("occupied"))).alias("latest"),
        )
        .groupBy("lot_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("occupied", "moves"))).alias(
                "chain"
            ),
            F.max("latest").alias("latest"),
        )
    )


def lot_occupancy_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each lot's occupancy and probability of being full for the next six hours.

    Applies the lot's historical transition probabilities, starting from its latest occupancy.
    An occupancy with no observed outgoing transitions is treated as an absorbing state.
    """
    events, slots = (
        read_table(spark, data_dir, name) for name in ("slot_events", "slots")
    )
    intervals = build_hourly_intervals(events, get_time_range(events).boundaries(HOUR))
    lots = fit_markov_chains(intervals).join(
        get_lot_capacities(slots), "lot_id", "left"
    )

    # Column ``<metric>_<n>`` maps each occupancy to the metric's expected value n hours later.
    metrics = {
        "expected_occupied": lambda occupied, _: occupied.cast("double"),
        "full_chance": lambda occupied, _: (occupied >= F.col("capacity")).cast(
            "double"
        ),
    }
    lots = lots.withColumns(
        {
            f"{name}_0": F.transform_values("chain", metric)
            for name, metric in metrics.items()
        }
    )
    outlook = []
    for horizon in range(1, OUTLOOK_HOURS + 1):
        lots = lots.withColumns(
            {
                f"{name}_{horizon}": _apply_transition(F.col(f"{name}_{horizon - 1}"))
                for name in metrics
            }
        )
        values = [
            F.col(f"{name}_{horizon}")[F.col("latest")].alias(name) for name in metrics
        ]
        outlook.append(F.struct(F.lit(horizon).alias("hours_ahead"), *values))
    return lots.select("lot_id", F.inline(F.array(*outlook)))


def _apply_transition(values: Column) -> Column:
    """Map each occupancy in ``chain`` to the expectation of ``values`` after one transition."""

    def expected_value(occupied: Column, transitions: Column) -> Column:
        total_count = F.aggregate(
            transitions, F.lit(0.0), lambda acc, x: acc + x["times"]
        )
        weighted_sum = F.aggregate(
            transitions,
            F.lit(0.0),
            lambda acc, x: acc + x["times"] * values[x["successor"]],
        )
        return F.when(F.size(transitions) > 0, weighted_sum / total_count).otherwise(
            values[occupied]
        )

    return F.transform_values("chain", expected_value)


def fit_weekly_seasonality(observations: DataFrame) -> DataFrame:
    """Estimate each lot's mean occupancy by ``local_hour`` and ``weekday``.

    Returns one row per lot and hour with ``by_weekday``, seven values starting on Monday. Each is
    the lot's mean for that hour, refined by day type and then by weekday. Input rows are weighted
    by ``weeks``; a zero-weight row does not affect the fit, but its hour appears in the output.
    """
    weekdays = [day for day_type in _DAY_TYPES for day in day_type]
    aggregates = []
    for day in weekdays:
        weight = F.when(F.col("weekday") == day, F.col("weeks")).otherwise(0)
        aggregates += [F.sum(weight * F.col("occupied")).alias(f"sum_{day}")]
        aggregates += [F.sum(weight).alias(f"count_{day}")]

    def sum_over_days(stat: str, days: Sequence[int]) -> Column:
        return reduce(operator.add, [F.col(f"{stat}_{day}") for day in days])

    def smoothed_mean(
        days: Sequence[int], prior_mean: Column, prior_weight: int
    ) -> Column:
        return (sum_over_days("sum", days) + prior_mean * prior_weight) / (
            sum_over_days("count", days) + prior_weight
        )

    lot_window = Window.partitionBy("lot_id")
    lot_sum, lot_count = (
        F.sum(sum_over_days(stat, weekdays)).over(lot_window)
        for stat in ("sum", "count")
    )
    by_hour = smoothed_mean(weekdays, F.col("lot_mean"), _HOUR_PRIOR)
    by_weekday = []
    for day_type in _DAY_TYPES:
        by_day_type = smoothed_mean(day_type, by_hour, _DAY_TYPE_PRIOR)
        by_weekday += [
            smoothed_mean([day], by_day_type, _WEEKDAY_PRIOR) for day in day_type
        ]
    return (
        observations.groupBy("lot_id", "local_hour")
        .agg(*aggregates)
        .withColumn(
            "lot_mean", F.coalesce(F.try_divide(lot_sum, lot_count), F.lit(0.0))
        )
        .select("lot_id", "local_hour", F.array(*by_weekday).alias("by_weekday"))
    )


def lot_occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each lot's hourly occupancy for the last week, training on the preceding weeks.

    ``predicted`` uses the lot's weekly seasonality since its first event, ``baseline`` is its mean
    over all training hours, and ``actual`` is the observed occupancy in the holdout week.
    """
    events, lots = (
        read_table(spark, data_dir, name) for name in ("slot_events", "lots")
    )
    hours = get_time_range(events).boundaries(HOUR)
    intervals = materialize(
        with_time_zone(build_hourly_intervals(events, hours), lots, drawn_from=lots)
    )
    start = F.col("start")
    stop = F.col("stop")
    cutoff = F.lit(hours.stop - FORECAST_HOURS)
    training = intervals.where(start < cutoff).withColumn("stop", F.least(stop, cutoff))
    holdout = _expand_last_week(
        intervals.where(stop > cutoff).withColumn("start", F.greatest(start, cutoff))
    )

    mean_occupancy = F.sum(F.col("occupied") * (stop - start)) / F.sum(stop - start)
    in_service = training.where((start > hours.start) | (F.col("occupied") > 0))
    observations = _expand_last_week(in_service).unionByName(
        holdout.withColumn("weeks", F.lit(0))
    )
    return (
        holdout.join(fit_weekly_seasonality(observations), ["lot_id", "local_hour"])
        .join(
            training.groupBy("lot_id").agg(mean_occupancy.alias("baseline")),
            "lot_id",
            "left",
        )
        .select(
            "lot_id",
            "hour_start",
            F.col("occupied").alias("actual"),
            F.coalesce("baseline", F.lit(0.0)).alias("baseline"),
            F.element_at("by_weekday", F.col("weekday")).alias("predicted"),
        )
    )


def _expand_last_week(intervals: DataFrame) -> DataFrame:
    """Explode the last week of each interval into hourly rows.

    ``weeks`` is the number of times that hour of the week occurs in the whole interval.
    """
    start, stop, hour, time_zone = map(F.col, ("start", "stop", "hour", "time_zone"))
    hours = F.sequence(F.greatest(start, stop - HOURS_PER_WEEK), stop - 1)
    hour_start = period_start(hour, HOUR)
    return intervals.withColumn("hour", F.explode(hours)).select(
        "lot_id",
        "occupied",
        hour_start.alias("hour_start"),
        local_hour(hour_start, time_zone).alias("local_hour"),
        local_weekday(hour_start, time_zone).alias("weekday"),
        (F.floor((hour - start) / HOURS_PER_WEEK) + 1).alias("weeks"),
    )
