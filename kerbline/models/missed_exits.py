"""Impute exits that sensors missed.

The gap between two consecutive ``ENTRY`` events contains a stay followed by a vacancy. If a slot's
last event is an ``ENTRY``, the stay is open: either the vehicle is still parked, or its exit was
missed, which happens at the lot's miss rate. Stay and vacancy durations are modelled as log-normal
per lot and fitted by expectation maximisation (EM). Each iteration weights candidate durations for
gaps and open stays under the current distributions and refits them, until all parameters converge.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import MINUTE, SECOND, timestamp_literal, micros_between
from kerbline.operators.joins import join_lookup
from kerbline.operators.ordering import following
from kerbline.operators.rows import get_time_range
from kerbline.operators.slots import order_slot_events
from kerbline.schemas import SLOT_KEY
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

# Events at most this far apart are treated as sensor stutter rather than vehicle movements.
STUTTER_THRESHOLD = MINUTE
MAX_ITERATIONS = 50

# Steps on each side of the grid of candidate stay durations. For a gap, a step is 0.25 in the
# log-odds of the stay's share, so the grid extends to one second of a 15-year gap. For an open
# stay, a step is 0.1 standard deviations.
_NUM_STEPS = 80
_PHASES = ("stay", "vacancy")
_PARAMETERS = [f"{phase}_{name}" for phase in _PHASES for name in ("mean", "variance")]
# Sufficient statistics for the log-normal fit: column name -> (phase, power of the log duration).
_MOMENTS = {
    f"{phase}_{name}": (phase, power)
    for phase in _PHASES
    for power, name in enumerate(("count", "sum", "squares"))
}
_DURATION_BUCKET_KEYS = ["lot_id", "kind", "log_length"]
# Pseudo-observations from the global prior, so that a lot with no complete stay can be fitted.
_DURATION_PRIOR_WEIGHT = 5
# Pseudo-count of exits in each lot's miss rate prior, one of which counts as missed.
_EXIT_PRIOR_WEIGHT = 20
_MIN_VARIANCE = 0.05
# Prevents weights from underflowing to 0, which would leave an extreme gap with no estimate.
_MAX_NEG_LOG_LIKELIHOOD = 700.0
_CONVERGENCE_TOLERANCE = 0.01


def missed_exit_imputation(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Estimate the exit time for each ``ENTRY`` not directly followed by another event type.

    ``kind`` is ``gap`` if the next event is also an ``ENTRY``, ``stutter`` if that entry is within
    a minute (no vehicle left), and ``open`` if there is no next event. ``chance_left`` is the
    probability that the vehicle left before the next event or, for open stays, the table's last
    event; below 0.5, an open stay ends in the future. ``overcounted_us`` is how long the slot was
    wrongly reported as occupied. ``converged`` is false if the lot's fit did not converge within
    ``max_iterations``.
    """
    intervals = materialize(
        _build_event_intervals(read_table(spark, data_dir, "slot_events"))
    )
    # Bucket intervals by rounded log duration to bound each lot's work per iteration.
    entries = intervals.where(F.col("entry").isNotNull()).select(
        "lot_id", "kind", F.round("log_length", 1).alias("log_length"), "entry.*"
    )
    buckets = materialize(
        entries.where("kind != 'stutter'").groupBy(_DURATION_BUCKET_KEYS).count()
    )
    params = _fit_duration_distributions(
        _compute_observed_moments(intervals), buckets, max_iterations
    )
    estimates = _compute_expected_moments(buckets, params).select(
        *_DURATION_BUCKET_KEYS, "chance_left", "stay_ratio", "converged"
    )

    is_stutter = F.col("kind") == "stutter"
    duration_us = F.greatest("length", F.lit(SECOND))
    stay_us = F.round(duration_us * F.col("stay_ratio")).cast("long")
    return join_lookup(entries, materialize(estimates), _DURATION_BUCKET_KEYS).select(
        F.col("event_id").alias("entry_event_id"),
        *SLOT_KEY,
        "kind",
        F.col("event_time").alias("started_at"),
        F.col("next_time").alias("next_entry_at"),
        F.when(is_stutter, 0.0).otherwise(F.col("chance_left")).alias("chance_left"),
        F.timestamp_micros(F.unix_micros("event_time") + stay_us).alias(
            "estimated_exit_at"
        ),
        stay_us.alias("estimated_stay_us"),
        F.greatest(F.col("length") - stay_us, F.lit(0)).alias("overcounted_us"),
        (is_stutter | F.col("converged")).alias("converged"),
    )


def _build_event_intervals(events: DataFrame) -> DataFrame:
    """Classify the interval from each event to the slot's next event, or else the table's last."""
    last_event_time = timestamp_literal(get_time_range(events).last)
    duration_us = micros_between("event_time", F.coalesce("next_time", last_event_time))
    occupied = F.col("occupied")
    next_occupied = F.col("next_occupied")
    kind = (
        F.when(occupied & next_occupied.isNull(), "open")
        .when(
            duration_us <= STUTTER_THRESHOLD,
            F.when(occupied & next_occupied, "stutter"),
        )
        .when(occupied & next_occupied, "gap")
        .when(occupied, "stay")
        .when(next_occupied, "vacancy")
    )
    entry = F.struct(
        "event_id", "slot_id", "event_time", "next_time", duration_us.alias("length")
    )
    return (
        order_slot_events(events)
        .scan(next_time=following("event_time"), next_occupied=following("occupied"))
        .to_frame()
        .where(kind.isNotNull())
        .select(
            "lot_id",
            kind.alias("kind"),
            F.log(F.greatest(duration_us / SECOND, F.lit(1.0))).alias("log_length"),
            F.when(~kind.isin(*_PHASES), entry).alias("entry"),
        )
    )


def _compute_observed_moments(intervals: DataFrame) -> DataFrame:
    """Return each lot's ``miss_rate`` and observed stay and vacancy moments, including priors."""
    kind, terms, global_means = F.col("kind"), {}, []
    for name, (phase, power) in _MOMENTS.items():
        term = F.pow("log_length", power)
        terms[name] = F.when(kind == phase, term)
        global_means.append(
            F.coalesce(F.avg(terms[name]), F.avg(term), F.lit(1.0)).alias(name)
        )
    prior = intervals.agg(*global_means).first()
    moments = [
        (
            F.coalesce(F.sum(term), F.lit(0.0)) + _DURATION_PRIOR_WEIGHT * prior[name]
        ).alias(name)
        for name, term in terms.items()
    ]
    exit_count = F.count_if(kind.isin("gap", "stay")) + _EXIT_PRIOR_WEIGHT
    miss_rate = ((F.count_if(kind == "gap") + 1) / exit_count).alias("miss_rate")
    return materialize(intervals.groupBy("lot_id").agg(miss_rate, *moments))


def _fit_duration_distributions(
    observed: DataFrame, buckets: DataFrame, max_iterations: int
) -> DataFrame:
    """Fit the mean and variance of each lot's log stay and vacancy durations using EM."""
    params = observed.withColumns(_estimate_parameters()).withColumn(
        "converged", F.lit(False)
    )
    params = params.select("lot_id", "miss_rate", "converged", *_PARAMETERS)
    for _ in range(max_iterations):
        unconverged = params.where(~F.col("converged"))
        if unconverged.isEmpty():
            break
        expected = _compute_expected_moments(buckets, unconverged).select(
            "lot_id", *_MOMENTS
        )
        pooled = expected.union(observed.select("lot_id", *_MOMENTS)).groupBy("lot_id")
        new_params = _estimate_parameters()
        max_delta = F.greatest(
            *(F.abs(value - F.col(name)) for name, value in new_params.items())
        )
        updated = unconverged.join(
            pooled.agg(*(F.sum(name).alias(name) for name in _MOMENTS)), "lot_id"
        )
        updated = updated.withColumns(
            new_params | {"converged": max_delta <= _CONVERGENCE_TOLERANCE}
        )
        params = materialize(
            params.where("converged")
            .union(updated.select(*params.columns))
            .hint("rebalance")
        )
    return params


def _estimate_parameters() -> dict[str, Column]:
    params = {}
    for phase in _PHASES:
        count = F.col(f"{phase}_count")
        mean = F.col(f"{phase}_sum") / count
        variance = F.col(f"{phase}_squares") / count - mean * mean
        # Round so that results do not depend on floating-point summation order across tasks.
        params[f"{phase}_mean"] = F.round(mean, 4)
        params[f"{phase}_variance"] = F.round(
            F.greatest(variance, F.lit(_MIN_VARIANCE)), 4
        )
    return params


def _compute_expected_moments(buckets: DataFrame, params: DataFrame) -> DataFrame:
    """Compute each bucket's expected moments, ``chance_left`` and stay-to-interval ratio."""
    step = F.col("step")
    log_length = F.col("log_length")
    is_gap = F.col("kind") == "gap"
    log_open_stay = F.col("stay_mean") + F.sqrt("stay_variance") * step / 10
    log_durations = {
        "stay": F.when(is_gap, log_length - F.log1p(F.exp(-step / 4))).otherwise(
            log_open_stay
        ),
        "vacancy": F.when(is_gap, log_length - F.log1p(F.exp(step / 4))),
    }
    sum_squared_z = sum(
        F.zeroifnull(
            F.pow(F.col(phase) - F.col(f"{phase}_mean"), 2) / F.col(f"{phase}_variance")
        )
        for phase in _PHASES
    )
    has_left = F.col("stay") < log_length
    weight = F.col("weight")
    miss_factor = F.when(has_left & ~is_gap, F.col("miss_rate")).otherwise(1)

    def weighted_mean(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, weight * value)) / F.sum(
            F.when(condition, weight)
        )

    all_rows = F.lit(True)
    exit_probability = F.round(weighted_mean(has_left.cast("int"), all_rows), 6)
    log_stay = F.when(
        exit_probability >= 0.5, weighted_mean(F.col("stay"), has_left)
    ).otherwise(weighted_mean(F.col("stay"), ~has_left))
    moments = [
        (F.col("count") * weighted_mean(F.pow(phase, power), all_rows)).alias(name)
        for name, (phase, power) in _MOMENTS.items()
    ]
    return (
        buckets.join(params, "lot_id")
        .withColumn(
            "step", F.explode(F.sequence(F.lit(-_NUM_STEPS), F.lit(_NUM_STEPS)))
        )
        .withColumns(log_durations)
        .withColumn(
            "weight",
            miss_factor
            * F.exp(-F.least(sum_squared_z / 2, F.lit(_MAX_NEG_LOG_LIKELIHOOD))),
        )
        .groupBy(*buckets.columns, "converged")
        .agg(
            exit_probability.alias("chance_left"),
            F.exp(F.round(log_stay - log_length, 9)).alias("stay_ratio"),
            *moments,
        )
    )
