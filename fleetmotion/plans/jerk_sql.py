"""DuckDB reference queries for the exact (non-approximate) ``jerk`` plans."""

from fleetmotion.plans.common_sql import (
    CHANNEL_LIST,
    FINITE_READINGS,
    IN_TIME_RANGE,
    STATISTICS,
    expand_template,
    floor_to,
    jerk_sql,
    unpivot_sql,
    format_second,
)
from fleetmotion.schemas import ACCELERATIONS, AXES

JERKS_BY_AXIS = unpivot_sql(jerk_sql(), "axis", AXES, "jerk_")

JERK_TABLE = f"""
    SELECT event_type, label, timestamp_us AS "timestamp", {CHANNEL_LIST},
           {expand_template('last_@', ACCELERATIONS)}, last_timestamp, jerk_x, jerk_y, jerk_z
    FROM {jerk_sql()}
"""

TOP_JERKS = f"""
    SELECT axis,
           row_number() OVER (PARTITION BY axis ORDER BY value DESC, event_type NULLS FIRST,
                              label NULLS FIRST, timestamp_us NULLS FIRST)::INTEGER AS place,
           event_type, label, timestamp_us, {format_second('timestamp_us')} AS "timestamp",
           value AS jerk
    FROM {JERKS_BY_AXIS} WHERE value IS NOT NULL QUALIFY place <= 100
"""

PEAK_JERK = f"SELECT * EXCLUDE (place) FROM ({TOP_JERKS}) WHERE place = 1"

PEAK_JERK_BY_SERIES = f"""
    SELECT event_type, label, axis, timestamp_us, {format_second('timestamp_us')} AS "timestamp",
           value AS jerk
    FROM {JERKS_BY_AXIS} WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_type, label, axis
                               ORDER BY value DESC, timestamp_us NULLS FIRST) = 1
"""

JERK_TIME_SLICE = f"""
    SELECT {format_second('timestamp_us')} AS "timestamp", event_type, label, jerk_x, jerk_y, jerk_z
    FROM {jerk_sql()} WHERE {IN_TIME_RANGE}
    ORDER BY timestamp_us, event_type NULLS FIRST, label NULLS FIRST
"""

PROFILE_JERK = f"SELECT axis, {STATISTICS} FROM {JERKS_BY_AXIS} GROUP BY axis"

JERK_PLOT_ENVELOPE = f"""
    SELECT event_type, label, axis,
           make_timestamp({floor_to('timestamp_us', 10_000_000)}) AS period_start,
           count(*) AS n, min(value) AS min_jerk, max(value) AS max_jerk
    FROM {JERKS_BY_AXIS} WHERE timestamp_us IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

PEAK_JERK_CONTEXT = f"""
    WITH peaks AS (
        SELECT event_type, label AS peak_label, timestamp_us AS peak_us
        FROM {jerk_sql()} WHERE timestamp_us IS NOT NULL AND jerk_x IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_type, label
                                   ORDER BY jerk_x DESC, timestamp_us) = 1)
    SELECT p.*, timestamp_us - peak_us AS offset_us, label, accel_x, accel_y, accel_z
    FROM peaks p JOIN {FINITE_READINGS} r
      ON p.event_type IS NOT DISTINCT FROM r.event_type AND abs(timestamp_us - peak_us) <= 1000000
"""
