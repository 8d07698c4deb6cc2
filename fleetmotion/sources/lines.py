"""Read CSV files as lines, each with its line number and its file's header.

Spark's CSV reader applies one column order to every file in a scan, so header drift would misalign
columns. Reading raw lines lets a single scan handle any number of layouts.

The returned DataFrames have the columns ``file_path`` (relative to the folder), ``event_type``,
``header`` (column names), ``positions`` (index of each standard column in the header, or -1),
``is_standard``, ``line_no`` and ``line``. Lines end in LF or CRLF. A leading byte-order mark (BOM)
and empty lines are skipped, and the header is line 0.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from fleetmotion.functions.csv_fields import field_texts
from fleetmotion.functions.file_names import event_type_from_path, relative_path
from fleetmotion.schemas import STANDARD_HEADER
from fleetmotion.sources.tree import FileTree
from fleetmotion.workspace import materialise, scratch_folder

# Files up to this size are read as a single value; larger files are split across tasks.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

FILE_COLUMNS = ("file_path", "event_type", "header", "positions", "is_standard")


def read_lines(
    spark: SparkSession,
    folder: str,
    suffix: str = ".csv",
    recursive: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the lines of all files under ``folder`` whose names end in ``suffix``.

    The common case, small files that need no mirroring, takes one scan and no shuffle.
    """
    tree = FileTree(spark, folder, suffix, recursive)
    unusual_files = tree.unusual_files(larger_than=whole_file_bytes)
    if unusual_files is not None:
        tree.mirror_to(scratch_folder(spark, "mirror"), unusual_files)
    is_small = F.col("file_size") <= whole_file_bytes
    binary_files = tree.scan(lambda: spark.read.format("binaryFile"))
    lines = lines_from_whole_files(binary_files.where(is_small), tree.root)
    if (
        unusual_files is None
        or unusual_files.where(F.col("size_bytes") > whole_file_bytes).isEmpty()
    ):
        return lines
    text = tree.scan(lambda: text_reader(spark))
    return lines.unionByName(lines_from_split_files(text.where(~is_small), tree.root))


def text_reader(spark: SparkSession) -> DataFrameReader:
    """Return a text reader that splits files across tasks and strips the BOM automatically."""
    return spark.read.format("text").option("lineSep", "\n")


def _with_file_metadata(rows: DataFrame, root: str) -> DataFrame:
    """Add ``FILE_COLUMNS`` from ``url`` and ``header_line``, once per file rather than per line."""
    quoted_names = [f"'{name}'" for name in STANDARD_HEADER]
    position_exprs = [
        f"int(array_position(header, {name})) - 1" for name in quoted_names
    ]
    return rows.withColumns(
        {"file_path": relative_path("url", root), "header": field_texts("header_line")}
    ).withColumns(
        {
            "event_type": event_type_from_path("file_path"),
            "positions": F.expr(f"array({', '.join(position_exprs)})"),
            "is_standard": F.expr(f"header = array({', '.join(quoted_names)})"),
        }
    )


def lines_from_whole_files(files: DataFrame, root: str) -> DataFrame:
    """Split files, given as rows with ``url`` and full ``content``, into numbered lines."""
    text_expr = "string(IF(substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content))"
    file_lines = files.selectExpr(
        "url",
        rf"array_remove(split(replace({text_expr} || '\n', '\r\n', '\n'), '\n'), '') AS lines",
        "get(lines, 0) AS header_line",
    )
    # With plain posexplode, Spark would split every file a second time to filter out blank files.
    return (
        _with_file_metadata(file_lines, root)
        .select(*FILE_COLUMNS, F.posexplode_outer("lines").alias("line_no", "line"))
        .where(F.isnotnull("line_no"))
        .withColumn("line_no", F.col("line_no").cast("long"))
    )


def lines_from_split_files(text: DataFrame, root: str) -> DataFrame:
    """Number the lines of a ``FileTree`` scan that uses ``text_reader``.

    Each join key covers at most one block, which limits skew.
    """
    line_expr = (
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    non_empty = text.selectExpr("url", "block", line_expr).where("line <> ''")
    # Materialise, because a rescan could use different splits after executors are added or removed.
    lines = materialise(non_empty.withColumn("serial", F.monotonically_increasing_id()))
    with_offsets = lines.join(materialise(_index_blocks(lines, root)), ["url", "block"])
    line_no_expr = "lines_before + serial - first_serial AS line_no"
    return with_offsets.selectExpr(*FILE_COLUMNS, line_no_expr, "line")


def _index_blocks(lines: DataFrame, root: str) -> DataFrame:
    """Return one row per block, with its file metadata and line offset within the file."""
    file_window = Window.partitionBy("url").orderBy("block")
    blocks = (
        lines.groupBy(F.xxhash64("url"), "block", "url")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            F.min_by("line", "serial").alias("first_line"),
        )
        .withColumns(
            {
                "lines_before": F.sum("n_lines").over(file_window) - F.col("n_lines"),
                "header_line": F.first("first_line").over(file_window),
            }
        )
    )
    with_metadata = _with_file_metadata(blocks, root)
    return with_metadata.select(
        "url", "block", "first_serial", "lines_before", *FILE_COLUMNS
    )
