"""Supervised models that predict event type, driving style and manoeuvres from the signal.

Every model trains on data from before ``held_out_from`` and scores all rows, so the rows marked
``held_out`` measure out-of-sample performance.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import SECOND_US, epoch_micros, from_epoch_second
from fleetmotion.functions.values import finite
from fleetmotion.learning.discriminant import fit_discriminant
from fleetmotion.learning.features import (
    extract_recording_features,
    extract_per_second_features,
    compute_per_second_statistics,
)
from fleetmotion.schemas import RECORDING_COL, SECOND
from fleetmotion.workspace import materialise

# Fallback score when there is no training data.
NEUTRAL_PROBABILITY = 0.5
# Default limit on labelled training examples for the recording-level models.
MAX_EXAMPLES = 200_000


def _is_held_out(second_col: str, held_out_from: datetime) -> Column:
    return F.col(second_col) >= epoch_micros(held_out_from) // SECOND_US


def _prepare_recording_features(
    readings: DataFrame, held_out_from: datetime
) -> DataFrame:
    held_out = _is_held_out("last_second", held_out_from)
    return materialise(
        extract_recording_features(readings).withColumn("held_out", held_out)
    )


def predict_event_types(
    readings: DataFrame, held_out_from: datetime, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each recording's actual and predicted event type.

    The model trains on at most ``max_examples`` recordings.
    """
    recordings = _prepare_recording_features(readings, held_out_from)
    train_df = recordings.where("NOT held_out AND event_type IS NOT NULL")
    model = fit_discriminant(train_df, "event_type", max_examples)

    @F.arrow_udf("string")
    def predict(features: pa.Array) -> pa.Array:
        return model.likeliest(features)

    predicted = predict("features") if model else F.lit(None).cast("string")
    return recordings.select(
        RECORDING_COL, "held_out", "event_type", predicted.alias("predicted_type")
    )


def score_driving_style(
    readings: DataFrame, held_out_from: datetime, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each recording's harsh-driving probability and the label derived from its event type.

    A calm U-turn produces more motion than a harsh lane change, so no single decision boundary
    separates the styles. The model classifies event types instead, and the score is the total
    probability of the harsh classes.
    """
    harsh_label = F.expr("""
        CASE WHEN event_type RLIKE '(?i)^harsh' THEN 1
             WHEN event_type RLIKE '(?i)^calm' THEN 0 END""")
    recordings = _prepare_recording_features(readings, held_out_from).withColumn(
        "harsh", harsh_label
    )
    train_df = recordings.where("NOT held_out AND harsh IS NOT NULL")
    model = fit_discriminant(train_df, "event_type", max_examples)

    @F.arrow_udf("double")
    def predict_harsh_probability(features: pa.Array) -> pa.Array:
        is_harsh = np.array(
            [name.lower().startswith("harsh") for name in model.classes]
        )
        return pa.array(model.chance_of(features, is_harsh))

    score = (
        predict_harsh_probability("features") if model else F.lit(NEUTRAL_PROBABILITY)
    )
    return recordings.select(RECORDING_COL, "held_out", "harsh", score.alias("score"))


def detect_manoeuvres(readings: DataFrame, held_out_from: datetime) -> DataFrame:
    """Return each second's manoeuvre probability and ground-truth label."""
    label_agg = F.expr("max(int(label <> '0')) AS manoeuvre")
    df, feature_cols = extract_per_second_features(
        materialise(compute_per_second_statistics(readings, label_agg))
    )
    df = materialise(
        df.select(
            RECORDING_COL,
            from_epoch_second("second").alias(SECOND),
            _is_held_out("second", held_out_from).alias("held_out"),
            "manoeuvre",
            *[finite(name).alias(name) for name in feature_cols],
        )
    )
    is_training = F.expr("NOT held_out AND manoeuvre IS NOT NULL")
    positive_rate, *means = (
        df.where(is_training).agg(*map(F.avg, ["manoeuvre", *feature_cols])).first()
    )
    score = F.lit(NEUTRAL_PROBABILITY if positive_rate is None else positive_rate)
    if positive_rate not in (None, 0, 1):
        imputed_df = df.fillna(
            {c: mean or 0.0 for c, mean in zip(feature_cols, means, strict=True)}
        )
        df = imputed_df.withColumn("features", array_to_vector(F.array(*feature_cols)))
        estimator = LogisticRegression(
            labelCol="manoeuvre", regParam=1e-3, maxIter=25, tol=1e-4
        )
        df = estimator.fit(df.where(is_training)).transform(df)
        score = vector_to_array(F.col("probability"))[1]
    return df.select(
        RECORDING_COL, SECOND, "held_out", "manoeuvre", score.alias("score")
    )
