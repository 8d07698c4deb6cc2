"""Column names and schemas shared by the whole library.

A *reading* is one line of a recording. A *series* is all readings with the same event type and
label. A *bucket* is one series in one UTC second. A *sample* is one recording at one timestamp.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORDING_COL = "recording_id"
TIME_COL = "timestamp_us"
SECOND = "date_timestamp"
SERIES_KEY = ("event_type", "label")
BUCKET_KEY = (SECOND, *SERIES_KEY)

AXES = ("x", "y", "z")
ACCELERATIONS = ("accel_x", "accel_y", "accel_z")
ROTATIONS = ("gyro_roll", "gyro_pitch", "gyro_yaw")
CHANNELS = (*ACCELERATIONS, *ROTATIONS)
LAST_ACCELERATIONS = tuple(f"last_{name}" for name in ACCELERATIONS)
JERKS = tuple(f"jerk_{axis}" for axis in AXES)

# Flag column for each manoeuvre type. The "is_breaking" spelling is kept because downstream
# consumers of the table depend on it.
FLAGS = {
    "accelerating": "is_accelerating",
    "braking": "is_breaking",
    "left": "is_turning_left",
    "right": "is_turning_right",
}

# CSV header written by the data loggers. The first column, the row index, is unnamed.
STANDARD_HEADER = ("", "timestamp", *CHANNELS, "label")

# Maximum length, in characters, of each string key column in the classified table.
KEY_LENGTHS = {"event_type": 255, "label": 50}


def build_schema(*groups: tuple[Sequence[str], DataType]) -> StructType:
    """Build a schema of nullable columns from (names, type) groups."""
    return StructType(
        [StructField(name, data_type) for names, data_type in groups for name in names]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(
        [*schema.fields, *(StructField(*column) for column in columns.items())]
    )


def build_totals_schema(channels: Sequence[str] = CHANNELS) -> StructType:
    """Build the schema for *totals*: partial counts and sums that, unlike means, are additive."""
    count_cols = ["n_readings", *(f"n_{name}" for name in channels)]
    return build_schema(
        (count_cols, LongType()), ([f"sum_{name}" for name in channels], DoubleType())
    )


READING_SCHEMA = build_schema(
    (SERIES_KEY, StringType()), ([TIME_COL], LongType()), (CHANNELS, DoubleType())
)

UNIFIED_SCHEMA = build_schema(
    (["c0"], IntegerType()),
    (SERIES_KEY, StringType()),
    (["timestamp"], LongType()),
    (CHANNELS, DoubleType()),
)

BUCKET_SCHEMA = build_schema(
    ([SECOND], TimestampType()),
    (SERIES_KEY, StringType()),
    (CHANNELS, DoubleType()),
    (["n_readings"], LongType()),
)

TOTALS_SCHEMA = StructType(
    [*(BUCKET_SCHEMA[key] for key in BUCKET_KEY), *build_totals_schema()]
)

CLASSIFIED_SCHEMA = build_schema(
    ([SECOND], TimestampType()),
    (SERIES_KEY, StringType()),
    (CHANNELS, DoubleType()),
    (["last_timestamp"], LongType()),
    (LAST_ACCELERATIONS, DoubleType()),
    (JERKS, DoubleType()),
    (list(FLAGS.values()), IntegerType()),
)
