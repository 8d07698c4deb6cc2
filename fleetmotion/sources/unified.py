"""Read unified CSV files, which have ten positional columns including the event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.filesystem import SharedPath
from fleetmotion.functions.csv_fields import (
    split_fields,
    to_integer,
    to_number,
    to_text,
    unquote,
)
from fleetmotion.functions.values import computed_once
from fleetmotion.operators.buckets import nullify_non_finite
from fleetmotion.schemas import CHANNELS, SERIES_KEY, TIME_COL
from fleetmotion.sources.lines import read_lines

# Output column and parser for each field, in file order. ``c0`` is the row index.
_FIELD_PARSERS = {
    "c0": to_integer,
    **dict.fromkeys(SERIES_KEY, to_text),
    TIME_COL: to_integer,
    **dict.fromkeys(CHANNELS, to_number),
}


def parse_unified(lines: DataFrame) -> DataFrame:
    """Parse each data line into a reading, using the same split and cast rules as recordings."""
    split_lines = lines.where("line_no > 0").select(
        computed_once(split_fields("line")).alias("fields")
    )
    raw = split_lines.select(
        *[F.get("fields", i).alias(name) for i, name in enumerate(_FIELD_PARSERS)]
    )
    unquoted = raw.withColumns({name: unquote(name) for name in _FIELD_PARSERS})
    return nullify_non_finite(
        unquoted.withColumns(
            {name: parser(name) for name, parser in _FIELD_PARSERS.items()}
        )
    )


def read_unified(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from a unified CSV file, or from all files in a folder."""
    input_path = SharedPath(spark, path)
    if input_path.is_folder():
        return parse_unified(read_lines(spark, path, suffix=""))
    folder, _, file_name = input_path.qualified.rpartition("/")
    lines = read_lines(spark, folder, suffix=file_name, recursive=False)
    return parse_unified(lines.where(F.col("file_path") == file_name))
