"""DuckDB SQL reference queries for the ``tables`` jobs."""

from fleetmotion.plans.common_sql import (
    CHANNEL_LIST,
    CLASSIFIED_COLUMNS,
    FINITE_READINGS,
    IN_FIRST_LOAD,
    LANDED_READINGS,
    FITS_KEY_LENGTHS,
    bucket_means_sql,
    classification_sql,
)

SINK_DATABASE_APPEND = (
    f"SELECT {CLASSIFIED_COLUMNS} FROM {classification_sql()} WHERE {FITS_KEY_LENGTHS}"
)

SINK_UPSERT = f"""
    WITH loads AS (
        SELECT *, 1 AS load_no
        FROM {classification_sql(f'(SELECT * FROM {FINITE_READINGS} WHERE {IN_FIRST_LOAD})')}
        UNION ALL
        SELECT *, 2
        FROM {classification_sql(f'(SELECT * FROM {FINITE_READINGS} WHERE NOT {IN_FIRST_LOAD})')})
    SELECT {CLASSIFIED_COLUMNS}, load_no FROM loads WHERE {FITS_KEY_LENGTHS}
    QUALIFY load_no = max(load_no) OVER (PARTITION BY date_timestamp, event_type, label)
"""

INCREMENTAL_CLASSIFY = (
    f"SELECT {CLASSIFIED_COLUMNS} FROM {classification_sql(threshold='0.2::DOUBLE')}"
)

_CURRENT_READINGS = f"""(
    SELECT * FROM {FINITE_READINGS}
    WHERE recording_id NOT IN (
        SELECT recording_id FROM recordings
        QUALIFY row_number()
            OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, recording_id DESC) > 1))"""

RETRACT_SUPERSEDED_RECORDINGS = f"SELECT * FROM {bucket_means_sql(_CURRENT_READINGS)}"

MERGE_LANDING_INTO_ARCHIVE = f"""
    WITH deliveries AS (
        SELECT file_name, uploaded_at AS delivered_at, NULL AS file_path, recording_id
        FROM recordings
        UNION ALL
        SELECT string_split(file_path, '/')[-1], modified_at, file_path, NULL
        FROM landing_files WHERE file_path LIKE '%.csv'),
    winners AS (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC,
                                   file_path DESC NULLS LAST, recording_id DESC) = 1)
    SELECT file_name, 'archive' AS origin, event_type, label, timestamp_us, {CHANNEL_LIST}
    FROM readings LEFT JOIN recordings USING (recording_id)
    WHERE file_name IS NULL OR recording_id IN (SELECT recording_id FROM winners)
    UNION ALL
    SELECT file_name, 'landing', event_type, label, timestamp_us, {CHANNEL_LIST}
    FROM {LANDED_READINGS} WHERE file_path IN (SELECT file_path FROM winners)
"""
