"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries favour readability over scalability: whole-series windows, self-joins and recursion
define the results the distributed operators must match. They read the input tables as views.
"""

from collections.abc import Iterable

from fleetmotion.schemas import (
    ACCELERATIONS,
    AXES,
    CHANNELS,
    CLASSIFIED_SCHEMA,
    STANDARD_HEADER,
)


def expand_template(
    template: str, names: Iterable[str] = CHANNELS, separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def floor_to(micros: str, width: int) -> str:
    return f"({micros} - (({micros} % {width}) + {width}) % {width})"


def format_second(micros: str) -> str:
    return f"strftime(make_timestamp({floor_to(micros, 1_000_000)}), '%Y-%m-%d %H:%M:%S.000')"


def null_safe_equals(left: str, right: str, join_keys: Iterable[str]) -> str:
    return expand_template(
        f"{left}.@ IS NOT DISTINCT FROM {right}.@", join_keys, " AND "
    )


def name_type(file_name_col: str) -> str:
    return f"regexp_extract({file_name_col}, '^(.*)_[^_]*$', 1)"


SECOND = f"({floor_to('timestamp_us', 1_000_000)} // 1000000)"
SECOND_START = f"make_timestamp({floor_to('timestamp_us', 1_000_000)})"
CHANNEL_LIST = expand_template("@")
CLASSIFIED_COLUMNS = expand_template("@", CLASSIFIED_SCHEMA.names)
FITS_KEY_LENGTHS = "length(event_type) <= 255 AND length(label) <= 50"
IN_TIME_RANGE = """timestamp_us BETWEEN epoch_us(TIMESTAMP '2019-02-14 16:52:00')
                               AND epoch_us(TIMESTAMP '2019-02-14 16:53:00')"""
IN_FIRST_LOAD = """recording_id IN (
    SELECT recording_id FROM recordings
    WHERE epoch_us(uploaded_at) < epoch_us(TIMESTAMP '2019-02-15'))"""
STATISTICS = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
                min(value) AS min_value, max(value) AS max_value"""
FLAG_COUNTS = """count(*) FILTER (is_accelerating = 1) AS n_accelerating,
                 count(*) FILTER (is_breaking = 1) AS n_braking,
                 count(*) FILTER (is_turning_left = 1) AS n_left,
                 count(*) FILTER (is_turning_right = 1) AS n_right"""

FINITE_READINGS = f"(SELECT * REPLACE ({expand_template('if(isfinite(@), @, NULL) AS @')}) FROM readings)"
TIMED_READINGS = f"(SELECT * FROM {FINITE_READINGS} WHERE timestamp_us IS NOT NULL)"

SAMPLES = f"""(
    SELECT recording_id, timestamp_us, {expand_template('avg(@) AS @')} FROM {TIMED_READINGS} GROUP BY ALL)"""


def unpivot_sql(
    source: str, name_col: str, columns: Iterable[str], prefix: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``name_col`` and ``value``."""
    return f"""(
        SELECT *, unnest([{expand_template("'@'", columns)}]) AS {name_col},
                  unnest([{expand_template(f'{prefix}@', columns)}]) AS value
        FROM {source})"""


def jerk_sql(source: str = FINITE_READINGS) -> str:
    jerk_template = """CASE WHEN last_accel_@ IS NULL OR last_timestamp IS NULL THEN 0
                   ELSE (accel_@ - last_accel_@) / nullif(timestamp_us - last_timestamp, 0)
              END AS jerk_@"""
    return f"""(
        SELECT *, {expand_template(jerk_template, AXES)}
        FROM (SELECT *, {expand_template('lag(@) OVER series AS last_@', ACCELERATIONS)},
                     lag(timestamp_us) OVER series AS last_timestamp
              FROM {source}
              WINDOW series AS (PARTITION BY event_type, label
                                ORDER BY timestamp_us NULLS FIRST, {expand_template('@ NULLS FIRST')})))"""


def bucket_means_sql(source: str = FINITE_READINGS) -> str:
    return f"""(
        SELECT {SECOND_START} AS date_timestamp, event_type, label, {expand_template('avg(@) AS @')},
               count(*) AS n_readings
        FROM {source} WHERE timestamp_us IS NOT NULL GROUP BY ALL)"""


def classification_sql(
    source: str = FINITE_READINGS,
    threshold: str = "coalesce(stddev_samp(gyro_yaw) OVER (), 0)",
) -> str:
    jerk_template = """CASE WHEN last_accel_@ IS NULL THEN 0
                   ELSE (accel_@ - last_accel_@) / (sec - last_timestamp) END AS jerk_@"""
    return f"""(
        SELECT *, {expand_template(jerk_template, AXES)},
               if(jerk_x > 0, 1, 0) AS is_accelerating, if(jerk_x < 0, 1, 0) AS is_breaking,
               if(gyro_yaw <= -threshold, 1, 0) AS is_turning_left,
               if(gyro_yaw >= threshold, 1, 0) AS is_turning_right
        FROM (SELECT *, {threshold} AS threshold, lag(sec, 1, 0) OVER series AS last_timestamp,
                     {expand_template('lag(@) OVER series AS last_@', ACCELERATIONS)}
              FROM (SELECT *, epoch(date_timestamp)::BIGINT AS sec FROM {bucket_means_sql(source)})
              WINDOW series AS (PARTITION BY event_type, label ORDER BY sec)))"""


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def csv_files_sql(table: str) -> str:
    """Build a subquery of each file's ``file_name``, non-empty ``lines`` and parsed ``header``."""
    return f"""(
        SELECT *, {_fields('lines[1]')} AS header, header = {list(STANDARD_HEADER)} AS is_standard
        FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name,
                     if(csv_text[1] = chr(65279), csv_text[2:], csv_text) AS unmarked,
                     list_filter(regexp_split_to_array(unmarked || chr(10), '\\r?\\n'),
                                 lambda l: l <> '') AS lines
              FROM {table}))"""


def data_lines_sql(table: str) -> str:
    """Build a subquery of data lines, each with a one-based ``line_no`` and parsed ``fields``."""
    return f"""(
        SELECT *, {_fields('line')} AS fields
        FROM (SELECT file_path, file_name, header, is_standard, unnest(lines[2:]) AS line,
                     unnest(range(1, len(lines))) AS line_no
              FROM {csv_files_sql(table)}))"""


def _parse_integer(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def _parse_double(expr: str) -> str:
    return f"""if(regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"""


NAMED_FIELD = "fields[list_position(header, '@')]"

LANDED_LINES = f"""(
    SELECT *, {name_type('file_name')} AS event_type,
           {expand_template(_parse_integer(NAMED_FIELD), [''])} AS row_index,
           {expand_template(_parse_integer(NAMED_FIELD), ['timestamp'])} AS timestamp_us,
           nullif({expand_template(NAMED_FIELD, ['label'])}, '') AS label,
           {expand_template(_parse_double(NAMED_FIELD) + ' AS @')}
    FROM {data_lines_sql('landing_files')})"""

LANDED_READINGS = f"(SELECT * FROM {LANDED_LINES} WHERE file_path LIKE '%.csv')"

UNIFIED_READINGS = f"""(
    SELECT {_parse_integer('fields[1]')} AS c0, nullif(fields[2], '') AS event_type,
           nullif(fields[3], '') AS label, {_parse_integer('fields[4]')} AS timestamp_us,
           {', '.join(f"{_parse_double(f'fields[{i}]')} AS {c}" for i, c in enumerate(CHANNELS, 5))}
    FROM {data_lines_sql('unified_files')})"""
