"""DuckDB SQL reference queries for the ``overview`` jobs that return exact results."""

from itertools import combinations

from fleetmotion.plans.common_sql import (
    CHANNEL_LIST,
    FINITE_READINGS,
    IN_TIME_RANGE,
    STATISTICS,
    expand_template,
    unpivot_sql,
    format_second,
)
from fleetmotion.schemas import ACCELERATIONS, CHANNELS, SERIES_KEY, TIME_COL

MEAN_ACCELERATION = f"""
    SELECT event_type, label, {expand_template('avg(@) AS avg_@', ACCELERATIONS)}
    FROM {FINITE_READINGS} GROUP BY ALL ORDER BY event_type NULLS FIRST, label NULLS FIRST
"""

ACTIVITY_SPAN = f"""
    SELECT {format_second('min(timestamp_us)')} AS min_timestamp,
           {format_second('max(timestamp_us)')} AS max_timestamp, count(*) AS n_readings
    FROM readings
"""

PROFILE_READINGS = f"""
    SELECT column_name, {STATISTICS}, NULL AS min_text, NULL AS max_text
    FROM {unpivot_sql(FINITE_READINGS, 'column_name', [TIME_COL, *CHANNELS])} GROUP BY column_name
    UNION ALL
    SELECT column_name, count(value), NULL, NULL, NULL, NULL, min(value), max(value)
    FROM {unpivot_sql('readings', 'column_name', SERIES_KEY)} GROUP BY column_name
"""

FILTER_EVENT_TYPE = "SELECT * FROM readings WHERE event_type = 'harsh_corner'"

FILTER_TIME_RANGE = f"SELECT * FROM readings WHERE {IN_TIME_RANGE}"

PREVIEW_READINGS = f"""
    SELECT row_number() OVER (ORDER BY {expand_template('@ NULLS FIRST', [TIME_COL, *SERIES_KEY, *CHANNELS])})::INTEGER
               AS place,
           event_type, label, timestamp_us, {CHANNEL_LIST}
    FROM readings WHERE timestamp_us IS NOT NULL QUALIFY place <= 10
"""

CHANNEL_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT event_type, '{a}' AS channel_a, '{b}' AS channel_b, count({a} + {b}) AS n,
           CASE WHEN count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1
                 AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1
                THEN corr({a}, {b}) END AS correlation
    FROM {FINITE_READINGS} GROUP BY event_type
    """ for a, b in combinations(CHANNELS, 2))
