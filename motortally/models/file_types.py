"""Predict a file's vehicle type from its contents when the file name does not specify one.

Most manufacturers build one type of vehicle, so naive Bayes over a file's (manufacturer, category)
pairs is sufficient. The model is a DataFrame that is joined to the features and never collected.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.functions.file_tags import VEHICLE_TYPES
from motortally.session import materialize

# Additive smoothing, so that a feature never seen with a type does not rule that type out.
SMOOTHING = 0.5

_FILE_KEY = ["file_id", "vehicle_type"]


def classify_files(facts: DataFrame, train_before: datetime.date) -> DataFrame:
    """Train on labelled files received before ``train_before`` and predict the type of all others.

    ``confidence`` is the posterior probability of ``predicted_type``. A file with only unseen
    features is assigned the most common type.
    """
    train_df, test_df = _train_test_split(facts, train_before)
    label_counts = [
        F.count_if(F.col("vehicle_type") == label).alias(label)
        for label in VEHICLE_TYPES
    ]
    model = materialize(train_df.groupBy("line").agg(*label_counts))
    vocab_size, *class_sizes = model.agg(
        F.count("*"), *map(F.sum, VEHICLE_TYPES)
    ).first()

    scores = []
    for label, class_size in zip(VEHICLE_TYPES, class_sizes):
        log_class_size = math.log((class_size or 0) + SMOOTHING * (vocab_size + 1))
        log_likelihood = F.sum(
            F.col("count") * (F.log(F.col(label) + SMOOTHING) - log_class_size)
        )
        scores.append(log_class_size + F.zeroifnull(log_likelihood))
    file_scores = (
        test_df.groupBy(*_FILE_KEY, "line")
        .count()
        .join(model, "line", "left")
        .groupBy(*_FILE_KEY)
        .agg(F.sum("count").alias("row_count"), F.array(*scores).alias("scores"))
    )
    max_score = F.array_max("scores")
    best_index = F.array_position("scores", max_score).cast("int")
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return file_scores.select(
        *_FILE_KEY,
        "row_count",
        F.element_at(F.lit(list(VEHICLE_TYPES)), best_index).alias("predicted_type"),
        (1 / normalizer).alias("confidence"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of scored files whose name specifies a type."""
    is_correct = (F.col("predicted_type") == F.col("vehicle_type")).cast("int")
    return predictions.where(F.col("vehicle_type").isin(*VEHICLE_TYPES)).agg(
        F.count("*").alias("held_out_files"), F.avg(is_correct).alias("accuracy")
    )


def _train_test_split(
    facts: DataFrame, train_before: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split the feature rows into those of training files and those of all other files.

    A row-level filter is enough unless a file has rows on both sides of the cutoff date.
    Only those few files need a join, which assigns them to the test set.
    """
    is_before_cutoff = F.to_date("received_at") < F.lit(train_before)
    features = facts.select(
        *_FILE_KEY,
        F.xxhash64("manufacturer", "vehicle_category").alias("line"),
        (is_before_cutoff & F.col("vehicle_type").isin(*VEHICLE_TYPES)).alias("trains"),
    )
    file_flags = features.groupBy(*_FILE_KEY).agg(
        (F.min("trains") < F.max("trains")).alias("mixed")
    )
    mixed_files = materialize(file_flags.where("mixed").drop("mixed"))
    train_candidates = features.where("trains")
    test_df = features.where("NOT trains").unionByName(
        train_candidates.join(mixed_files, _FILE_KEY, "left_semi")
    )
    return train_candidates.join(mixed_files, _FILE_KEY, "left_anti"), test_df
