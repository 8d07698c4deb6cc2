"""DuckDB SQL reference queries for the ``signals`` jobs that can be expressed in SQL."""

from fleetmotion.plans.common_sql import (
    SAMPLES,
    TIMED_READINGS,
    bucket_means_sql,
    expand_template,
    floor_to,
)
from fleetmotion.schemas import ACCELERATIONS, CHANNELS

_STEPS = f"""(
    SELECT *, timestamp_us - lag(timestamp_us) OVER recording AS step_us,
           {expand_template('lag(@) OVER recording AS last_@')}
    FROM {SAMPLES} WINDOW recording AS (PARTITION BY recording_id ORDER BY timestamp_us))"""

_LOWPASSED = f"""(
    SELECT * REPLACE ({expand_template('avg(@) OVER nearby AS @', ['accel_x', 'gyro_yaw'])})
    FROM {TIMED_READINGS}
    WINDOW nearby AS (PARTITION BY event_type, label ORDER BY timestamp_us
                      RANGE BETWEEN 500000 PRECEDING AND 500000 FOLLOWING))"""

LOWPASS_CLASSIFY = f"""
    SELECT date_timestamp, event_type, label, accel_x, gyro_yaw,
           if(change > 1e-9, 1, 0) AS is_accelerating, if(change < -1e-9, 1, 0) AS is_breaking,
           if(gyro_yaw <= -threshold, 1, 0) AS is_turning_left,
           if(gyro_yaw >= threshold, 1, 0) AS is_turning_right
    FROM (SELECT *, coalesce(stddev_samp(gyro_yaw) OVER (), 0) AS threshold,
                 accel_x - lag(accel_x)
                     OVER (PARTITION BY event_type, label ORDER BY date_timestamp)
                     AS change
          FROM {bucket_means_sql(_LOWPASSED)})
"""

DESPIKE_READINGS = f"""
    SELECT recording_id, timestamp_us, {expand_template('median(@) OVER around AS @')}
    FROM {SAMPLES}
    WINDOW around AS (PARTITION BY recording_id ORDER BY timestamp_us
                      ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

_INTERPOLATED = """
    if(grid_us = timestamp_us, @, @ + (last_@ - @) * (timestamp_us - grid_us) / step_us)"""

RESAMPLE_UNIFORM = f"""
    SELECT recording_id, grid_us, {expand_template(_INTERPOLATED + ' AS @', CHANNELS)}
    FROM (SELECT *, {floor_to('timestamp_us', 50_000)} - 50000 * unnest(range(21)) AS grid_us
          FROM {_STEPS})
    WHERE grid_us = timestamp_us OR (step_us <= 1000000 AND grid_us > timestamp_us - step_us)
"""

_INTEGRAL = """
    sum(if(step_us <= 1000000, coalesce((@ + last_@) / 2 * step_us / 1e6, 0), 0))
        OVER (PARTITION BY recording_id ORDER BY timestamp_us)"""

INTEGRATE_MOTION = f"""
    SELECT recording_id, timestamp_us, {expand_template(_INTEGRAL, ['gyro_yaw'])} AS heading_change,
           {expand_template(_INTEGRAL, ['accel_x'])} AS speed_change
    FROM {_STEPS}
"""

RECORDING_JERK_SCORES = f"""
    SELECT recording_id, count(*) AS n_steps, sqrt(avg(jerk ** 2)) AS rms_jerk,
           max(jerk) AS peak_jerk
    FROM (SELECT recording_id,
                 sqrt({expand_template('(@ - last_@) ** 2', ACCELERATIONS, ' + ')}) * 1e6 / step_us AS jerk
          FROM {_STEPS} WHERE step_us <= 75000)
    WHERE jerk IS NOT NULL GROUP BY recording_id
"""

VIBRATION_SPECTRUM = f"""
    WITH instants AS (
        SELECT recording_id, event_type, timestamp_us, avg(accel_z) AS z,
               timestamp_us - lag(timestamp_us)
                   OVER (PARTITION BY recording_id, event_type ORDER BY timestamp_us) AS step_us
        FROM {TIMED_READINGS} WHERE accel_z IS NOT NULL
        GROUP BY recording_id, event_type, timestamp_us),
    stretches AS (
        SELECT *, count(*) FILTER (step_us > 75000)
                      OVER (PARTITION BY recording_id, event_type ORDER BY timestamp_us) AS stretch
        FROM instants),
    placed AS (
        SELECT *, row_number()
                  OVER (PARTITION BY recording_id, event_type, stretch ORDER BY timestamp_us) - 1
                  AS i
        FROM stretches),
    frames AS (
        SELECT event_type, bin,
               (sum(z * cos(pi() * (bin * i % 40) / 20)) ** 2
                + sum(z * sin(pi() * (bin * i % 40) / 20)) ** 2) / 1600 AS power
        FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM placed)
        GROUP BY recording_id, event_type, stretch, i // 40, bin HAVING count(*) = 40)
    SELECT event_type, bin, bin / 2 AS frequency_hz, count(*) AS n_frames, avg(power) AS mean_power
    FROM frames GROUP BY event_type, bin
"""
