"""Detect faulty sensors from their events, using supervised classification or anomaly scoring."""

import operator
from functools import partial, reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, MINUTE, micros_between
from kerbline.models.training import repartition_deterministically
from kerbline.operators.joins import join_lookup
from kerbline.operators.ordering import OrderedRows, position, previous
from kerbline.operators.rows import last_per_key
from kerbline.operators.slots import order_slot_events
from kerbline.parallel import run_concurrently
from kerbline.schemas import SLOT_KEY
from kerbline.scratch import cached, materialize
from kerbline.sources.tables import read_table

NUM_FOLDS = 3

# Feature name -> minimum standard deviation. Most sensors never report a fault, so without a
# floor a single unusual event would have an infinite z-score.
FEATURES = {
    "event_count": 0.15,
    "rapid_events": 0.03,
    "repeated_types": 0.02,
    "fault_reports": 0.015,
    "unknown_types": 0.02,
    "longest_silence": 0.3,
}

# Prior weight, in slots, for shrinking each lot's quartiles towards the fleet-wide quartiles.
_FLEET_WEIGHT = 4
_IQR_TO_STDDEV = 1 / 1.349


def build_sensor_features(events: DataFrame) -> DataFrame:
    """Compute the :data:`FEATURES` per slot, as fractions of its events or log-scaled values."""
    gap_us = micros_between("time_before", "event_time")
    event_type = F.col("event_type")

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    slots = (
        order_slot_events(events)
        .scan(time_before=previous("event_time"), type_before=previous("event_type"))
        .to_frame()
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("*").alias("events"),
            fraction_where(gap_us <= MINUTE).alias("rapid_events"),
            fraction_where(event_type == F.col("type_before")).alias("repeated_types"),
            fraction_where(event_type == "FAULT").alias("fault_reports"),
            fraction_where(~event_type.isin("ENTRY", "EXIT", "FAULT")).alias(
                "unknown_types"
            ),
            F.max(gap_us).alias("longest_gap"),
            F.max("event_time").alias("last_heard"),
        )
    )
    idle_us = micros_between("last_heard", events.agg(F.max("event_time")).scalar())
    return slots.withColumns(
        {
            "event_count": F.log("events"),
            "longest_silence": F.log1p(F.greatest("longest_gap", idle_us) / HOUR),
        }
    ).select(*SLOT_KEY, "events", *FEATURES)


def faulty_sensor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault classifier on attendants' sensor checks and score every slot.

    Labelled slots get an out-of-fold score from a random forest trained on the other folds.
    Unlabelled slots get the mean score of all the fold models.
    """
    features = build_sensor_features(read_table(spark, data_dir, "slot_events"))
    labels = _get_latest_labels(read_table(spark, data_dir, "slot_checks"))
    slots = materialize(features.join(labels, SLOT_KEY, "left")).withColumns(
        {
            "features": array_to_vector(F.array(*FEATURES)),
            "faulty": F.col("label").cast("double"),
        }
    )
    labelled = slots.where(F.col("label").isNotNull())
    fold_counts = labelled.groupBy("fold").agg(F.count("*"), F.sum("faulty")).collect()
    training = repartition_deterministically(
        labelled, SLOT_KEY, sum(count for _, count, _ in fold_counts)
    )

    def fit_fold(fold: int) -> RandomForestClassificationModel | float:
        """Fit a forest on the other folds, or return a smoothed fault rate if a class is absent."""
        row_count = sum(count for fold_id, count, _ in fold_counts if fold_id != fold)
        faulty_count = sum(
            faulty for fold_id, _, faulty in fold_counts if fold_id != fold
        )
        if faulty_count in (0, row_count):
            return (faulty_count + 1) / (row_count + 2)
        forest = RandomForestClassifier(
            labelCol="faulty", numTrees=60, maxDepth=4, minInstancesPerNode=3, seed=fold
        )
        return forest.fit(training.where(F.col("fold") != fold))

    with cached(training):
        models = run_concurrently(
            spark, *[partial(fit_fold, fold) for fold in range(NUM_FOLDS)]
        )

    for fold, model in enumerate(models):
        if isinstance(model, float):
            slots = slots.withColumn(f"score_{fold}", F.lit(model))
        else:
            fault_probability = vector_to_array(F.col("probability"))[1]
            slots = model.transform(slots).select(
                *slots.columns, fault_probability.alias(f"score_{fold}")
            )
    scores = [F.col(f"score_{fold}") for fold in range(NUM_FOLDS)]
    score = F.coalesce(
        F.get(F.array(*scores), "fold"), reduce(operator.add, scores) / NUM_FOLDS
    )
    return slots.select(*SLOT_KEY, "label", "fold", score.alias("score"))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by how far their features deviate from their lot's baseline.

    The baseline is each feature's median and interquartile range, which are robust to a few broken
    sensors. ``score`` is the distance from it in standard deviations, ``main_sign`` is the feature
    with the largest deviation, and ``place`` is the inspection rank, starting at 1.
    """
    slots = materialize(
        build_sensor_features(read_table(spark, data_dir, "slot_events"))
    )
    # Rounding bounds the distinct values that an exact percentile has to count.
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in FEATURES
    ]
    fleet_quartiles = slots.agg(*quartiles).first()
    lot_weight = F.col("slots") / (F.col("slots") + _FLEET_WEIGHT)

    baselines = []
    for name, min_stddev in FEATURES.items():
        q1, median, q3 = (
            lot_weight * F.col(name)[i] + (1 - lot_weight) * value
            for i, value in enumerate(fleet_quartiles[name] or [0.0] * 3)
        )
        stddev = F.greatest((q3 - q1) * _IQR_TO_STDDEV, F.lit(min_stddev))
        baselines += [median.alias(f"usual_{name}"), stddev.alias(f"spread_{name}")]
    lots = slots.groupBy("lot_id").agg(F.count("*").alias("slots"), *quartiles)

    z_scores = {
        name: F.abs(F.col(name) - F.col(f"usual_{name}")) / F.col(f"spread_{name}")
        for name in FEATURES
    }
    score = F.sqrt(reduce(operator.add, [z * z for z in z_scores.values()]))
    feature_scores = [
        F.struct(z.alias("off"), F.lit(feature).alias("name"))
        for feature, z in z_scores.items()
    ]
    scored = join_lookup(
        slots, materialize(lots.select("lot_id", *baselines)), ["lot_id"]
    ).select(
        *SLOT_KEY,
        "events",
        score.alias("score"),
        F.greatest(*feature_scores)["name"].alias("main_sign"),
        (-score).alias("worst_first"),
    )
    ranked = OrderedRows.of(scored, [], ["worst_first", *SLOT_KEY]).scan(
        place=position()
    )
    return ranked.to_frame().select(*SLOT_KEY, "events", "score", "main_sign", "place")


def _get_latest_labels(checks: DataFrame) -> DataFrame:
    """Return each slot's latest check result as ``label``, with a ``fold`` from its check ID."""
    valid_checks = checks.dropna(subset=[*SLOT_KEY, "checked_at", "sensor_faulty"])
    return last_per_key(valid_checks, SLOT_KEY, ["checked_at", "check_id"]).select(
        *SLOT_KEY,
        F.col("sensor_faulty").alias("label"),
        F.pmod("check_id", F.lit(NUM_FOLDS)).cast("int").alias("fold"),
    )
