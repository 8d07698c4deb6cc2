"""DuckDB SQL reference queries that compute the final output of each ``streams`` job in one batch."""

from fleetmotion.plans.common_sql import (
    CHANNEL_LIST,
    CLASSIFIED_COLUMNS,
    FINITE_READINGS,
    FLAG_COUNTS,
    IN_FIRST_LOAD,
    LANDED_READINGS,
    STATISTICS,
    FITS_KEY_LENGTHS,
    TIMED_READINGS,
    UNIFIED_READINGS,
    bucket_means_sql,
    classification_sql,
    expand_template,
    floor_to,
    jerk_sql,
    unpivot_sql,
)
from fleetmotion.schemas import ACCELERATIONS, CHANNELS, JERKS

STREAM_CLASSIFY = f"""
    SELECT {CLASSIFIED_COLUMNS}
    FROM {classification_sql(f'(SELECT * FROM {LANDED_READINGS} WHERE is_standard)')} WHERE {FITS_KEY_LENGTHS}
"""

STREAM_CLASSIFY_UNIFIED = f"""
    SELECT {CLASSIFIED_COLUMNS} FROM {classification_sql(UNIFIED_READINGS)} WHERE {FITS_KEY_LENGTHS}
"""

STREAM_CHECKPOINT_RESUME = f"""
    SELECT {CLASSIFIED_COLUMNS}, n_readings FROM {classification_sql()} WHERE {FITS_KEY_LENGTHS}
"""

REBUILD_CLASSIFIED_TABLE = f"""
    SELECT 'loaded' AS stage, count(*) AS n_rows, {FLAG_COUNTS}
    FROM {classification_sql(f'(SELECT * FROM {FINITE_READINGS} WHERE {IN_FIRST_LOAD})')} WHERE {FITS_KEY_LENGTHS}
    UNION ALL
    SELECT 'reset', 0, 0, 0, 0, 0
    UNION ALL
    SELECT 'rebuilt', count(*), {FLAG_COUNTS} FROM {classification_sql()} WHERE {FITS_KEY_LENGTHS}
"""

STREAM_INGEST_RECORDINGS = f"""
    SELECT file_path, r.event_type, m.event_type AS manifest_type, row_index, label,
           timestamp_us AS "timestamp", {CHANNEL_LIST}
    FROM {LANDED_READINGS} r LEFT JOIN file_manifest m USING (file_name) WHERE is_standard
"""

STREAM_BUCKET_MEANS = f"SELECT * FROM {bucket_means_sql()}"

_ON_TIME = f"""(
    SELECT * FROM {FINITE_READINGS} JOIN recordings USING (recording_id)
    WHERE timestamp_us BETWEEN epoch_us(uploaded_at) - 86400000000 AND epoch_us(uploaded_at))"""

STREAM_BOUNDED_LATENESS = f"SELECT * FROM {bucket_means_sql(_ON_TIME)}"

STREAM_BATCH_PROFILE = f"""
    SELECT channel, {STATISTICS} FROM {unpivot_sql(bucket_means_sql(), 'channel', CHANNELS)} GROUP BY channel
"""

_DISTINCT_READINGS = f"""(
    SELECT DISTINCT event_type, label, timestamp_us, {CHANNEL_LIST} FROM {TIMED_READINGS})"""

STREAM_DEDUPE_READINGS = f"SELECT * FROM {bucket_means_sql(_DISTINCT_READINGS)}"

STREAM_SLIDING_ROUGHNESS = f"""
    SELECT event_type, make_timestamp(start_us) AS period_start, count(*) AS n,
           stddev_samp(accel_z) AS roughness, max(accel_z) - min(accel_z) AS peak_to_peak
    FROM (SELECT *, {floor_to('timestamp_us', 2_000_000)} - 2000000 * unnest(range(5)) AS start_us
          FROM {TIMED_READINGS} WHERE accel_z IS NOT NULL)
    GROUP BY ALL
"""

STREAM_ACTIVITY_SESSIONS = f"""
    WITH steps AS (
        SELECT *, timestamp_us - lag(timestamp_us)
                      OVER (PARTITION BY event_type ORDER BY timestamp_us) AS step_us
        FROM {TIMED_READINGS})
    SELECT event_type, min(timestamp_us) AS start_us, max(timestamp_us) AS end_us,
           count(*) AS n_readings, max(abs(gyro_yaw)) AS max_abs_yaw
    FROM (SELECT *, count(*) FILTER (step_us > 60000000)
                        OVER (PARTITION BY event_type ORDER BY timestamp_us) AS breaks
          FROM steps)
    GROUP BY event_type, breaks
"""

STREAM_LIVE_REPORT = f"""
    SELECT event_type, label, count(*) AS n_readings, {expand_template('avg(@) AS avg_@', ACCELERATIONS)},
           {expand_template('max(@) AS max_@', JERKS)}
    FROM {jerk_sql()} GROUP BY ALL
"""

STREAM_HARSH_BRAKING_ALERTS = f"""
    WITH RECURSIVE hits AS (
        SELECT recording_id, timestamp_us, min(accel_x) AS accel_x
        FROM {TIMED_READINGS} WHERE accel_x <= -0.3 GROUP BY ALL),
    alerts AS (
        SELECT recording_id, min(timestamp_us) AS timestamp_us, 1 AS alert_no
        FROM hits GROUP BY recording_id
        UNION ALL
        SELECT recording_id, min(h.timestamp_us), alert_no + 1
        FROM alerts a JOIN hits h USING (recording_id)
        WHERE h.timestamp_us >= a.timestamp_us + 5000000 GROUP BY recording_id, alert_no)
    SELECT * FROM alerts JOIN hits USING (recording_id, timestamp_us)
"""
