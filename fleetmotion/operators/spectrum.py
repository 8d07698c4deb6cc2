"""Power spectrum analysis of a sensor channel."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import (
    MAX_STEP_US,
    MINUTE_US,
    NOMINAL_STEP_US,
    SECOND_US,
)
from fleetmotion.operators.buckets import means_by_timestamp
from fleetmotion.operators.timeline import Timeline
from fleetmotion.schemas import RECORDING_COL, TIME_COL


def mean_spectrum(
    readings: DataFrame, channel: str = "accel_z", frame_size: int = 40
) -> DataFrame:
    """Compute mean power per event type and frequency bin over frames of ``frame_size`` samples.

    Each gap-free run of samples is split into frames from its start. Partial frames are dropped.
    """

    @F.arrow_udf("array<double>")
    def compute_power_udf(frames: pa.Array) -> pa.Array:
        values = frames.flatten().to_numpy().reshape(-1, frame_size)
        power = np.abs(np.fft.rfft(values)[:, 1:]) ** 2 / frame_size**2
        offsets = np.arange(len(values) + 1, dtype=np.int32) * power.shape[1]
        return pa.ListArray.from_arrays(offsets, power.ravel())

    # Wrap the nullable event type in a struct so that the key is never null.
    samples = (
        means_by_timestamp(readings, [channel], [RECORDING_COL, "event_type"])
        .where(F.isnotnull(channel))
        .select(RECORDING_COL, F.struct("event_type").alias("kind"), TIME_COL, channel)
    )
    timeline = Timeline((RECORDING_COL, "kind"), TIME_COL, MINUTE_US)
    pivot_exprs = [
        f"sum(IF(slot = {slot}, {channel}, 0))" for slot in range(frame_size)
    ]
    frames = (
        timeline.with_stretches(samples, TIME_COL, MAX_STEP_US)
        .withColumn("slot", F.col("position") % frame_size)
        .groupBy(RECORDING_COL, "kind", "stretch", F.expr(f"position DIV {frame_size}"))
        .agg(
            F.count("*").alias("n"),
            F.expr(f"array({', '.join(pivot_exprs)}) AS samples"),
        )
        .where(F.col("n") == frame_size)
    )
    return (
        frames.select("kind.event_type", compute_power_udf("samples").alias("powers"))
        .select("event_type", F.posexplode_outer("powers").alias("index", "power"))
        .groupBy("event_type", F.expr("index + 1 AS bin"))
        .agg(F.count("*").alias("n_frames"), F.avg("power").alias("mean_power"))
        .withColumn(
            "frequency_hz", F.col("bin") * (SECOND_US / (frame_size * NOMINAL_STEP_US))
        )
        .select("event_type", "bin", "frequency_hz", "n_frames", "mean_power")
    )
