"""Jobs that train and apply machine learning models on the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.learning import hidden_states, supervised, unsupervised
from fleetmotion.operators.buckets import bucket_means
from fleetmotion.sources.archive import read_readings

# Default start of the holdout period: data from here on is scored but excluded from training.
HELD_OUT_FROM = datetime(2019, 2, 22, tzinfo=UTC)


def cluster_motion_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster one-second buckets into eight regimes, as an alternative to the rule-based flags."""
    return unsupervised.cluster_regimes(bucket_means(read_readings(spark, data_dir)))


def score_anomalous_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each second's anomaly score within its event type, jointly over all six channels."""
    return unsupervised.score_anomalies(bucket_means(read_readings(spark, data_dir)))


def learn_driving_style(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Predict each recording's probability of harsh driving from its sensor signal alone."""
    return supervised.score_driving_style(read_readings(spark, data_dir), held_out_from)


def learn_event_type(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Predict each recording's event type, for files whose name or manifest entry is wrong."""
    return supervised.predict_event_types(read_readings(spark, data_dir), held_out_from)


def learn_manoeuvre_detector(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train on the labels and predict the probability that each second contains a manoeuvre."""
    return supervised.detect_manoeuvres(read_readings(spark, data_dir), held_out_from)


def learn_hidden_motion_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one sequence model and decode a smoothed driving state per recording and second."""
    chunks = hidden_states.build_observation_chunks(read_readings(spark, data_dir))
    return hidden_states.decode_states(chunks, hidden_states.fit_states(chunks))
