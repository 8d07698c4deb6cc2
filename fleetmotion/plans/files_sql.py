"""DuckDB reference queries for the ``files`` plans."""

from fleetmotion.plans.common_sql import (
    CHANNEL_LIST,
    IN_TIME_RANGE,
    LANDED_LINES,
    LANDED_READINGS,
    NAMED_FIELD,
    UNIFIED_READINGS,
    csv_files_sql,
    data_lines_sql,
    expand_template,
    jerk_sql,
    unpivot_sql,
    name_type,
    format_second,
)
from fleetmotion.schemas import AXES, STANDARD_HEADER


def _means_and_peaks_sql(source: str) -> str:
    return f"""
    WITH parsed AS MATERIALIZED {source},
         axes AS {unpivot_sql(jerk_sql('parsed'), 'axis', AXES, 'jerk_')}
    SELECT 'mean' AS section, axis, event_type, label, NULL::VARCHAR AS "timestamp",
           avg(value) AS value
    FROM {unpivot_sql('parsed', 'axis', AXES, 'accel_')} GROUP BY ALL
    UNION ALL
    SELECT 'peak', axis, event_type, label, {format_second('timestamp_us')}, value
    FROM axes WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY axis
        ORDER BY value DESC, event_type NULLS FIRST, label NULLS FIRST, timestamp_us NULLS FIRST
    ) = 1
    """


BATCH_REPORT = _means_and_peaks_sql(LANDED_READINGS)

EXPLORE_UNIFIED_CSV = f"""
    {_means_and_peaks_sql(UNIFIED_READINGS)}
    UNION ALL
    SELECT unnest(['count', 'avg', 'stddev', 'min', 'max']), axis, NULL, NULL, NULL,
           unnest([count(value), avg(value), stddev_samp(value), min(value), max(value)])
    FROM axes GROUP BY axis
    UNION ALL
    SELECT 'slice', axis, event_type, label, {format_second('timestamp_us')}, value
    FROM axes WHERE {IN_TIME_RANGE}
    UNION ALL
    SELECT 'first', NULL, NULL, NULL, {format_second('min(timestamp_us)')}, NULL FROM parsed
    UNION ALL
    SELECT 'last', NULL, NULL, NULL, {format_second('max(timestamp_us)')}, NULL FROM parsed
"""

DISCOVER_RECORDINGS = f"""
    SELECT file_path, file_name, {name_type('file_name')} AS event_type,
           try_cast(regexp_extract(file_name, '_([0-9]{{1,18}})[.]csv$', 1) AS BIGINT)
               AS name_stamp,
           strlen(csv_text) AS size_bytes
    FROM {csv_files_sql('landing_files')} WHERE file_path LIKE '%.csv'
"""

SCAN_RECORDINGS = f"""
    SELECT file_path, row_index, event_type, label, timestamp_us AS "timestamp", {CHANNEL_LIST}
    FROM {LANDED_READINGS}
"""

SCAN_UNIFIED_CSV = f"""
    SELECT c0, event_type, label, timestamp_us AS "timestamp", {CHANNEL_LIST}
    FROM {UNIFIED_READINGS}
"""

AUDIT_RECORDING_HEADERS = f"""
    SELECT file_path,
           CASE WHEN header IS NULL THEN 'empty' WHEN is_standard THEN 'standard'
                WHEN len(missing) > 0 THEN 'incomplete' ELSE 'drifted' END AS status,
           coalesce(array_to_string(missing, ','), '') AS missing_names,
           coalesce(array_to_string(extra, ','), '') AS extra_names,
           greatest(len(lines) - 1, 0) AS n_lines
    FROM (SELECT *,
                 list_filter({list(STANDARD_HEADER[1:])},
                             lambda n: NOT list_contains(coalesce(header, []), n)) AS missing,
                 list_filter(header,
                             lambda n: NOT list_contains({list(STANDARD_HEADER)}, n)) AS extra
          FROM {csv_files_sql('landing_files')} WHERE file_path LIKE '%.csv')
"""

_REWRITTEN_FIELD = f"""
    if(regexp_matches({NAMED_FIELD}, '[,"]'), '"' || replace({NAMED_FIELD}, '"', '""') || '"',
       coalesce({NAMED_FIELD}, ''))"""

REPAIR_RECORDING_LAYOUTS = f"""
    SELECT file_path,
           CASE status WHEN 'standard' THEN 'kept' WHEN 'drifted' THEN 'rewritten'
                       ELSE 'refused' END AS action,
           if(status = 'drifted', concat('{','.join(STANDARD_HEADER)}', chr(10), body), NULL)
               AS new_text
    FROM ({AUDIT_RECORDING_HEADERS})
    LEFT JOIN (SELECT file_path,
                      string_agg(concat_ws(',', {expand_template(_REWRITTEN_FIELD, STANDARD_HEADER)})
                                     || chr(10),
                                 '' ORDER BY line_no) AS body
               FROM {data_lines_sql('landing_files')} GROUP BY file_path) USING (file_path)
"""

QUARANTINE_BAD_LINES = f"""
    SELECT file_path, line_no,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN timestamp_us IS NULL THEN 'timestamp'
                {expand_template("WHEN @ IS NULL THEN '@'", separator=' ')}
                WHEN label IS NULL THEN 'label' END AS reason,
           line AS line_text
    FROM {LANDED_READINGS} WHERE reason IS NOT NULL
"""

EXPORT_UNIFIED_CSV = f"""
    SELECT (line_no - 1)::INTEGER AS c0, nullif(m.event_type, '') AS event_type, label,
           timestamp_us AS "timestamp", {CHANNEL_LIST}
    FROM {LANDED_LINES} JOIN file_manifest m USING (file_name)
"""
