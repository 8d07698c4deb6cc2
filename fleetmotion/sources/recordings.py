"""Parse CSV recordings into typed readings and validate their lines and headers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.functions.csv_fields import (
    split_fields,
    to_integer,
    to_number,
    to_text,
    unquote,
)
from fleetmotion.functions.values import computed_once
from fleetmotion.operators.buckets import nullify_non_finite
from fleetmotion.schemas import CHANNELS, STANDARD_HEADER, TIME_COL
from fleetmotion.sources.lines import read_lines
from fleetmotion.sources.listing import list_recordings

# Output column and parser for each field of the standard header, in header order.
FIELD_PARSERS: dict[str, Callable[[str], Column]] = {
    "row_index": to_integer,
    TIME_COL: to_integer,
    **dict.fromkeys(CHANNELS, to_number),
    "label": to_text,
}

REQUIRED_COLUMNS = STANDARD_HEADER[1:]


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and a string column per ``FIELD_PARSERS`` key, using each file's header."""
    split_lines = lines.withColumn("fields", computed_once(split_fields("line")))
    raw_cols = {
        name: F.expr(f"get(fields, positions[{i}])")
        for i, name in enumerate(FIELD_PARSERS)
    }
    return split_lines.withColumns(raw_cols).withColumns(
        {name: unquote(name) for name in FIELD_PARSERS}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines with ``FIELD_PARSERS``. Missing, empty or malformed fields become null."""
    typed_cols = {name: parser(name) for name, parser in FIELD_PARSERS.items()}
    return nullify_non_finite(
        with_raw_fields(lines.where("line_no > 0")).withColumns(typed_cols)
    )


def read_recordings(
    spark: SparkSession, folder: str, recursive: bool = True
) -> DataFrame:
    """Read all ``*.csv`` recordings under ``folder`` into one DataFrame, keeping duplicates."""
    parsed = parse_lines(read_lines(spark, folder, recursive=recursive))
    return parsed.select(
        "file_path", "row_index", "event_type", "label", TIME_COL, *CHANNELS
    )


def with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: the first schema check that a line fails, or null if the line is valid."""
    required = zip(REQUIRED_COLUMNS, list(FIELD_PARSERS)[1:], strict=True)
    null_checks = [F.when(F.isnull(column), name) for name, column in required]
    field_count_check = F.when(F.size("fields") != F.size("header"), "field_count")
    return parsed.withColumn("reason", F.coalesce(field_count_check, *null_checks))


def missing_names(header: Column) -> Column:
    """Return the required column names missing from ``header``, in standard order."""
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)


def audit_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each recording's drift from the standard header and its data line count."""
    file_stats = (
        read_lines(spark, folder)
        .groupBy("file_path", "header", "is_standard")
        .agg(F.max("line_no").alias("n_lines"))
    )
    header = F.coalesce("header", F.array())
    extra_names = F.filter(header, lambda name: ~name.isin(*STANDARD_HEADER))
    status = (
        F.when(F.isnull("header"), "empty")
        .when(F.col("is_standard"), "standard")
        .when(F.size(missing_names(header)) > 0, "incomplete")
        .otherwise("drifted")
    )
    return (
        list_recordings(spark, folder)
        .join(file_stats, "file_path", "left")
        .select(
            "file_path",
            status.alias("status"),
            F.array_join(missing_names(header), ",").alias("missing_names"),
            F.array_join(extra_names, ",").alias("extra_names"),
            F.zeroifnull("n_lines").alias("n_lines"),
        )
    )
