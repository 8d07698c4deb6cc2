"""DuckDB SQL reference queries for the ``quality`` jobs."""

from fleetmotion.plans.common_sql import (
    CHANNEL_LIST,
    FINITE_READINGS,
    SAMPLES,
    SECOND_START,
    TIMED_READINGS,
    expand_template,
    unpivot_sql,
    name_type,
    null_safe_equals,
)
from fleetmotion.schemas import BUCKET_KEY, CHANNELS

RECORDING_SUMMARY = f"""
    WITH sizes AS (
        SELECT recording_id, count(*) AS n_readings, min(timestamp_us) AS first_us,
               max(timestamp_us) AS last_us,
               count(*) FILTER ({expand_template('@ IS NULL', ['label', 'timestamp_us', *CHANNELS], ' OR ')})
                   AS n_incomplete
        FROM {FINITE_READINGS} GROUP BY recording_id),
    steps AS (
        SELECT recording_id, median(step) AS median_step_us
        FROM (SELECT recording_id, timestamp_us - lag(timestamp_us)
                         OVER (PARTITION BY recording_id ORDER BY timestamp_us) AS step
              FROM {SAMPLES})
        GROUP BY recording_id)
    SELECT recording_id, file_name, coalesce(n_readings, 0) AS n_readings,
           coalesce(n_incomplete, 0) AS n_incomplete, first_us, last_us, median_step_us,
           epoch_us(uploaded_at) - last_us AS upload_delay_us
    FROM sizes LEFT JOIN steps USING (recording_id) FULL JOIN recordings USING (recording_id)
"""

SAMPLING_FAULTS = """
    SELECT *, CASE WHEN step_us < 0 THEN 'backward' WHEN step_us = 0 THEN 'stalled'
                   WHEN step_us > 75000 THEN 'gap' END AS fault
    FROM (SELECT *, timestamp_us - lag(timestamp_us)
                        OVER (PARTITION BY recording_id ORDER BY row_index, timestamp_us) AS step_us
          FROM (SELECT DISTINCT recording_id, row_index, timestamp_us FROM readings
                WHERE row_index IS NOT NULL AND timestamp_us IS NOT NULL))
    WHERE fault IS NOT NULL
"""

STUCK_SENSOR_RUNS = f"""
    SELECT recording_id, channel, min(timestamp_us) AS start_us, max(timestamp_us) AS end_us,
           count(*) AS n_samples, value AS stuck_value
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY recording_id, channel ORDER BY timestamp_us)
                 - row_number()
                     OVER (PARTITION BY recording_id, channel, value ORDER BY timestamp_us)
                     AS run
          FROM {unpivot_sql(SAMPLES, 'channel', CHANNELS)})
    WHERE value IS NOT NULL GROUP BY recording_id, channel, value, run HAVING count(*) >= 20
"""

MOUNT_CALIBRATION = f"""
    SELECT recording_id, sqrt(accel_x ** 2 + accel_y ** 2 + accel_z ** 2) AS gravity,
           degrees(asin(-accel_x / nullif(gravity, 0))) AS pitch_deg,
           CASE WHEN gravity > 0 AND accel_y = 0 THEN if(accel_z < 0, 180, 0)
                WHEN gravity > 0 THEN degrees(atan2(accel_y, accel_z)) END AS roll_deg,
           gyro_roll AS bias_roll, gyro_pitch AS bias_pitch, gyro_yaw AS bias_yaw
    FROM (SELECT recording_id, {expand_template('median(@) AS @')} FROM {FINITE_READINGS} GROUP BY ALL)
"""

DEDUPE_READINGS = f"""
    SELECT event_type, label, timestamp_us, recording_id, {CHANNEL_LIST},
           count(*) OVER instant AS n_copies,
           count(DISTINCT [{CHANNEL_LIST}]) OVER instant > 1 AS conflicting
    FROM {TIMED_READINGS} LEFT JOIN recordings USING (recording_id)
    WINDOW instant AS (PARTITION BY event_type, label, timestamp_us)
    QUALIFY row_number() OVER (instant ORDER BY
        {expand_template('@ DESC NULLS LAST', ['uploaded_at', 'recording_id', 'row_index', *CHANNELS])}) = 1
"""

_UPLOAD_BUCKETS = f"""(
    SELECT DISTINCT recording_id, {SECOND_START} AS date_timestamp, event_type, label
    FROM readings)"""

OVERLAPPING_RECORDINGS = f"""
    WITH present AS (
        SELECT * FROM {_UPLOAD_BUCKETS} LEFT JOIN recordings USING (recording_id)
        WHERE date_timestamp IS NOT NULL)
    SELECT a.recording_id AS recording_a, b.recording_id AS recording_b, count(*) AS n_shared,
           min(a.date_timestamp) AS first_second, max(a.date_timestamp) AS last_second,
           coalesce(a.file_name = b.file_name, false) AS same_name
    FROM present a JOIN present b
      ON {null_safe_equals('a', 'b', BUCKET_KEY)} AND a.recording_id < b.recording_id
    GROUP BY ALL
"""

ACTIVITY_SESSIONS = """
    WITH marked AS (
        SELECT *, coalesce(timestamp_us - lag(timestamp_us)
                      OVER (PARTITION BY event_type, label ORDER BY timestamp_us) > 60000000, true)
                      AS opens
        FROM readings WHERE timestamp_us IS NOT NULL)
    SELECT event_type, label, session_no,
           min(timestamp_us) AS start_us, max(timestamp_us) AS end_us,
           count(*) AS n_readings, count(DISTINCT recording_id) AS n_recordings
    FROM (SELECT *, count(*) FILTER (opens)
                        OVER (PARTITION BY event_type, label ORDER BY timestamp_us) AS session_no
          FROM marked)
    GROUP BY ALL
"""

CHECK_SINK_CONSTRAINTS = f"""
    SELECT *, date_timestamp IS NULL OR event_type IS NULL OR label IS NULL AS null_key,
           coalesce(length(event_type) > 255 OR length(label) > 50, false) AS too_long,
           NOT null_key AND count(*) OVER (PARTITION BY date_timestamp, event_type, label) > 1
               AS duplicate_key
    FROM {_UPLOAD_BUCKETS} QUALIFY null_key OR too_long OR duplicate_key
"""

TAG_FROM_MANIFEST = f"""
    SELECT recording_id, file_name, m.event_type, r.event_type AS old_event_type, label,
           timestamp_us, {CHANNEL_LIST}
    FROM readings r JOIN recordings USING (recording_id) JOIN file_manifest m USING (file_name)
"""

RECONCILE_MANIFEST = f"""
    WITH deliveries AS (
        SELECT file_name FROM recordings
        UNION ALL
        SELECT string_split(file_path, '/')[-1] FROM landing_files WHERE file_path LIKE '%.csv')
    SELECT file_name, coalesce(n, 0) AS n_deliveries, {name_type('file_name')} AS name_type,
           event_type AS manifest_type,
           CASE WHEN n IS NULL THEN 'missing' WHEN event_type IS NULL THEN 'unlisted'
                WHEN event_type <> name_type THEN 'mismatch' ELSE 'ok' END AS status
    FROM (SELECT file_name, count(*) AS n FROM deliveries GROUP BY ALL)
    FULL JOIN file_manifest USING (file_name)
"""
