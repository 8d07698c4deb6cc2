"""A hidden Markov model of driving states, trained by Baum-Welch and decoded by Viterbi.

Recordings are split into slightly overlapping chunks of a few minutes, so no task holds a whole
recording. Every training pass is one Spark aggregation of expected counts over all chunks.
Decoding near a chunk boundary cannot use observations beyond the overlap, so if the signal stays
ambiguous for that long, the result can differ from the Viterbi path of the whole recording.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import from_epoch_second
from fleetmotion.learning.statistics import sum_statistics
from fleetmotion.operators.buckets import recording_means_per_second
from fleetmotion.operators.joins import with_group_aggregates
from fleetmotion.operators.timeline import CHUNK_COL, IS_OWN_COL, Timeline
from fleetmotion.schemas import RECORDING_COL, SECOND
from fleetmotion.workspace import materialise

log = logging.getLogger(__name__)

OBSERVED = ("accel_x", "gyro_yaw")

# Initial mean of each state, in standard deviations of the observed channels.
FIRST_GUESS = {
    "steady": (0.0, 0.0),
    "accelerating": (1.5, 0.0),
    "braking": (-1.5, 0.0),
    "left": (0.0, -1.5),
    "right": (0.0, 1.5),
}

CHUNKS = Timeline((RECORDING_COL,), "second", 240)
OVERLAP_SECONDS = 20

# Cap on the log-likelihood ratio between states for one second. Decoding penalises each state
# change by half this value, so switching state for a single second and back is never optimal.
MAX_EVIDENCE = 8.0
MIN_VARIANCE = 0.05


class SequenceBatch:
    """Observations from a batch of chunks, split into contiguous sequences for vectorisation."""

    def __init__(self, batch: pa.RecordBatch):
        points = batch["points"].flatten()
        self.chunk = pc.list_parent_indices(batch["points"]).to_numpy()
        self.second = points.field("second").to_numpy()
        self.own = points.field(IS_OWN_COL).to_numpy(zero_copy_only=False)
        self.values = np.column_stack(
            [points.field(c).to_numpy(False) for c in OBSERVED]
        )
        self.follows = np.r_[
            False, (np.diff(self.chunk) == 0) & (np.diff(self.second) == 1)
        ]
        # steps[k] holds the indices of the rows that are k + 1 seconds into their sequence.
        self.steps = []
        rows = np.flatnonzero(~self.follows)
        has_next = np.r_[self.follows[1:], False]
        while (rows := rows[has_next[rows]] + 1).size:
            self.steps.append(rows)


@dataclass(frozen=True)
class StateModel:
    """Gaussian HMM parameters, with one variance per channel shared by all states."""

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def first_guess(cls) -> "StateModel":
        n = len(FIRST_GUESS)
        means = np.array(list(FIRST_GUESS.values()))
        return cls(
            np.full(n, 1 / n),
            0.8 * np.eye(n) + 0.2 / n,
            means,
            np.full(len(OBSERVED), 0.3),
        )

    def evidence(self, data: SequenceBatch) -> np.ndarray:
        """Return clipped emission log-likelihoods, relative to each second's most likely state.

        Null channel values are ignored.
        """
        nll = (
            np.nansum((data.values[:, None] - self.means) ** 2 / self.variances, axis=2)
            / 2
        )
        return -np.minimum(nll - nll.min(axis=1, keepdims=True), MAX_EVIDENCE)

    def expected_counts(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute expected sufficient statistics with the forward-backward algorithm (E-step).

        Returns one row per state: its start count, its transition counts to each state, and the
        count, sum and sum of squares of each channel.
        """
        data = SequenceBatch(batch)
        likelihood = np.exp(self.evidence(data))
        forward = _normalise_weights(self.initial * likelihood)
        backward = np.ones_like(likelihood)
        for rows in data.steps:
            forward[rows] = _normalise_weights(
                forward[rows - 1] @ self.transitions * likelihood[rows]
            )
        for rows in reversed(data.steps):
            backward[rows - 1] = _normalise_weights(
                likelihood[rows] * backward[rows] @ self.transitions.T
            )

        posterior = _normalise_weights(forward * backward) * data.own[:, None]
        target_rows = np.flatnonzero(data.follows & data.own)
        source = forward[target_rows - 1]
        target = likelihood[target_rows] * backward[target_rows]
        target /= (source @ self.transitions * target).sum(axis=1, keepdims=True)
        values = np.nan_to_num(data.values)
        moments = np.hstack([~np.isnan(data.values), values, values**2])
        transition_counts = source.T @ target * self.transitions
        return np.column_stack(
            [
                posterior[~data.follows].sum(axis=0),
                transition_counts,
                posterior.T @ moments,
            ]
        )

    def updated(self, counts: np.ndarray) -> "StateModel":
        """Re-estimate the model from ``expected_counts`` (M-step).

        A pseudo-count of one prevents states with no observations from dropping out.
        """
        start_counts, transition_counts, moments = np.split(
            counts, [1, 1 + len(self.means)], axis=1
        )
        weights, sums, sum_squares = np.split(moments, 3, axis=1)
        means = (sums + self.means) / (weights + 1)
        scatter = (sum_squares - 2 * means * sums + means**2 * weights).sum(axis=0)
        variances = np.maximum(scatter / (weights.sum(axis=0) + 1), MIN_VARIANCE)
        transitions = _normalise_weights(
            transition_counts + self.first_guess().transitions
        )
        return StateModel(
            _normalise_weights(start_counts.ravel() + 1), transitions, means, variances
        )

    def best_path(self, data: SequenceBatch) -> np.ndarray:
        """Return each second's state on the Viterbi path through its sequence."""
        log_emissions = self.evidence(data)
        log_transitions = (
            np.log(self.transitions) - (1 - np.eye(len(self.means))) * MAX_EVIDENCE / 2
        )
        score = log_emissions + np.log(self.initial)
        backpointers = np.zeros(log_emissions.shape, dtype=int)
        for rows in data.steps:
            candidates = score[rows - 1][:, :, None] + log_transitions
            backpointers[rows], score[rows] = (
                candidates.argmax(1),
                candidates.max(1) + log_emissions[rows],
            )
        path = score.argmax(axis=1)
        for rows in reversed(data.steps):
            path[rows - 1] = backpointers[rows, path[rows]]
        return path


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def build_observation_chunks(readings: DataFrame) -> DataFrame:
    """Return one row per chunk, with its per-second observations in ``points``.

    Channels are scaled by their fleet-wide standard deviation. Acceleration is centred on the
    recording's median, so that a tilted sensor does not look like constant braking.
    """
    means_df = materialise(recording_means_per_second(readings, OBSERVED))
    stddevs = means_df.agg(
        *[F.stddev_pop(name).alias(name) for name in OBSERVED]
    ).first()
    tilt = F.percentile_approx("accel_x", 0.5, 100).alias("tilt")
    scaled_df = (
        with_group_aggregates(means_df, RECORDING_COL, tilt)
        .withColumn("accel_x", F.expr("accel_x - tilt"))
        .withColumns({name: F.col(name) / (stddevs[name] or 1.0) for name in OBSERVED})
    )
    return materialise(
        CHUNKS.with_halo(scaled_df, OVERLAP_SECONDS, OVERLAP_SECONDS)
        .groupBy(CHUNK_COL, RECORDING_COL)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("second", IS_OWN_COL, *OBSERVED))
            ).alias("points")
        )
    )


def fit_states(
    chunks: DataFrame, max_passes: int = 25, tolerance: float = 0.02
) -> StateModel:
    """Train until every state mean changes by less than ``tolerance`` standard deviations per pass.

    If training does not converge within ``max_passes``, log a warning and return the last model.
    """
    model = StateModel.first_guess()
    shape = (len(FIRST_GUESS), 1 + len(FIRST_GUESS) + 3 * len(OBSERVED))
    for _ in range(max_passes):
        previous = model
        model = model.updated(sum_statistics(chunks, model.expected_counts, shape))
        if np.abs(model.means - previous.means).max() < tolerance:
            return model
    log.warning("the hidden states had not settled after %d passes", max_passes)
    return model


def decode_states(chunks: DataFrame, model: StateModel) -> DataFrame:
    """Return the decoded ``state`` for each recording and second."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = SequenceBatch(batch)
            states = pa.array(list(FIRST_GUESS)).take(model.best_path(data))
            columns = [batch[RECORDING_COL].take(data.chunk), data.second, states]
            yield pa.record_batch(columns, [RECORDING_COL, "second", "state"]).filter(
                data.own
            )

    decoded_df = chunks.mapInArrow(
        decode_batches, f"{RECORDING_COL} long, second long, state string"
    )
    return decoded_df.select(
        RECORDING_COL, from_epoch_second("second").alias(SECOND), "state"
    )
