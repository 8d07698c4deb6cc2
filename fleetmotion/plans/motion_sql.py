"""DuckDB reference queries for the ``motion`` plans."""

from fleetmotion.plans.common_sql import (
    CLASSIFIED_COLUMNS,
    FINITE_READINGS,
    FLAG_COUNTS,
    IN_FIRST_LOAD,
    STATISTICS,
    bucket_means_sql,
    classification_sql,
    expand_template,
    unpivot_sql,
    null_safe_equals,
)
from fleetmotion.schemas import BUCKET_KEY, FLAGS, ROTATIONS, SERIES_KEY

BUCKET_MEANS = f"SELECT * FROM {bucket_means_sql()}"

CLASSIFY_MOTION = f"SELECT {CLASSIFIED_COLUMNS} FROM {classification_sql()}"

TURN_THRESHOLD = f"""
    SELECT count(gyro_yaw) AS n_buckets, coalesce(stddev_samp(gyro_yaw), 0) AS threshold
    FROM {bucket_means_sql()}
"""

TURN_THRESHOLD_SWEEP = f"""
    WITH scoped AS (
        SELECT event_type, gyro_yaw, unnest(['fleet', 'own']) AS scope,
               unnest([stddev_samp(gyro_yaw) OVER (),
                       stddev_samp(gyro_yaw) OVER (PARTITION BY event_type)]) AS deviation
        FROM {bucket_means_sql()}),
    trials AS (
        SELECT *, coalesce(deviation, 0) * "percent" / 100 AS threshold
        FROM (SELECT *, unnest([50, 100, 150, 200, 300]) AS "percent" FROM scoped))
    SELECT event_type, scope, "percent", threshold,
           count(*) FILTER (gyro_yaw <= -threshold) AS n_left,
           count(*) FILTER (gyro_yaw >= threshold) AS n_right
    FROM trials GROUP BY ALL
"""

CLIPPED_TURN_THRESHOLD = f"""
    WITH RECURSIVE passes AS (
        SELECT event_type, 0 AS pass, list(gyro_yaw) AS kept
        FROM {bucket_means_sql()} WHERE gyro_yaw IS NOT NULL GROUP BY event_type
        UNION ALL
        SELECT event_type, pass + 1, list_filter(kept, lambda v: abs(v - centre) <= reach) AS next
        FROM (SELECT *, list_avg(kept) AS centre,
                     2.5 * coalesce(list_stddev_samp(kept), 0) + 1e-12 AS reach
              FROM passes WHERE pass < 30)
        WHERE len(next) < len(kept))
    SELECT event_type, max(len(kept)) AS n_start, min(len(kept)) AS n_kept, max(pass) AS n_rounds,
           arg_max(list_avg(kept), pass) AS centre,
           arg_max(coalesce(list_stddev_samp(kept), 0), pass) AS threshold
    FROM passes GROUP BY event_type
"""

PROFILE_GYRO_BY_EVENT_TYPE = f"""
    SELECT event_type, channel, {STATISTICS}
    FROM {unpivot_sql(bucket_means_sql(), 'channel', ROTATIONS)} GROUP BY ALL
"""

MANOEUVRE_EPISODES = f"""
    WITH kinds AS (
        SELECT *, unnest({list(FLAGS)}) AS kind, unnest([{expand_template('@', FLAGS.values())}]) AS is_set
        FROM {classification_sql()})
    SELECT event_type, label, kind, min(date_timestamp) AS start_second,
           max(date_timestamp) AS end_second, count(*) AS n_seconds
    FROM (SELECT *,
                 sec - row_number() OVER (PARTITION BY event_type, label, kind ORDER BY sec) AS run
          FROM kinds WHERE is_set = 1)
    GROUP BY event_type, label, kind, run
"""

DASHBOARD_ROLLUPS = f"""
    SELECT grain, date_trunc(grain, date_timestamp) AS period_start, event_type,
           count(*) AS n_buckets, {FLAG_COUNTS}
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {classification_sql()}) GROUP BY ALL
"""

FLAG_SHARES = f"""
    SELECT CASE grouping(event_type, label) WHEN 0 THEN 'series' WHEN 1 THEN 'event_type'
                ELSE 'all' END AS scope,
           event_type, label, count(*) AS n_buckets,
           {', '.join(f'avg({name}) AS share_{kind}' for kind, name in FLAGS.items())}
    FROM {classification_sql()} GROUP BY ROLLUP (event_type, label)
"""

MOTION_STATE_TRANSITIONS = f"""
    WITH states AS (
        SELECT *, CASE WHEN is_turning_left = 1 THEN 'left' WHEN is_turning_right = 1 THEN 'right'
                       WHEN is_breaking = 1 THEN 'braking'
                       WHEN is_accelerating = 1 THEN 'accelerating' ELSE 'steady' END AS state
        FROM {classification_sql()})
    SELECT a.event_type, a.state AS from_state, b.state AS to_state, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY a.event_type, a.state) AS probability
    FROM states a JOIN states b ON {null_safe_equals('a', 'b', SERIES_KEY)} AND b.sec = a.sec + 1
    GROUP BY a.event_type, a.state, b.state
"""

BRAKING_BEFORE_TURNS = f"""
    WITH flagged AS {classification_sql()},
    turns AS (SELECT * FROM flagged WHERE is_turning_left = 1 OR is_turning_right = 1)
    SELECT t.event_type, t.label, t.date_timestamp AS turn_second,
           max(b.date_timestamp) AS braking_second, min(t.sec - b.sec)::INTEGER AS lead_seconds
    FROM turns t
    ANTI JOIN turns p ON {null_safe_equals('t', 'p', SERIES_KEY)} AND p.sec = t.sec - 1
    LEFT JOIN (SELECT * FROM flagged WHERE is_breaking = 1) b
      ON t.event_type IS NOT DISTINCT FROM b.event_type AND b.sec BETWEEN t.sec - 10 AND t.sec - 1
    GROUP BY ALL
"""

LATE_UPLOAD_REVISIONS = f"""
    SELECT {expand_template('o.@', BUCKET_KEY)},
           concat({expand_template('o.@', FLAGS.values())}) AS old_flags,
           concat({expand_template('n.@', FLAGS.values())}) AS new_flags,
           o.n_readings AS old_n, n.n_readings AS new_n
    FROM {classification_sql(f'(SELECT * FROM {FINITE_READINGS} WHERE {IN_FIRST_LOAD})')} o
    JOIN {classification_sql()} n ON {null_safe_equals('o', 'n', BUCKET_KEY)}
    WHERE old_flags <> new_flags OR old_n <> new_n
"""
