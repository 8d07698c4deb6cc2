"""Parsing of recording file names, which have the form ``{event_type}_{epoch micros}.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmotion.functions.values import ColumnOrName


def file_name(path: ColumnOrName) -> Column:
    """Return the part of a path or URL after its last slash."""
    return F.substring_index(path, "/", -1)


def event_type_from_path(path: ColumnOrName) -> Column:
    """Return the file name up to its last underscore, or an empty string if it has none."""
    return F.regexp_extract(file_name(path), r"(?s)^(.*)_", 1)


def name_stamp(path: ColumnOrName) -> Column:
    """Extract the timestamp between the last underscore and ``.csv``; null unless 1-18 digits."""
    return F.regexp_extract(file_name(path), r"_([0-9]{1,18})\.csv\z", 1).try_cast(
        "long"
    )


def relative_path(url: ColumnOrName, base_dir: str) -> Column:
    """Convert ``_metadata.file_path`` to a decoded path relative to the qualified ``base_dir``.

    The URL is percent-encoded except for plus signs, so those are escaped before decoding.
    """
    depth = len([part for part in base_dir.split("/") if part])
    relative_url = F.regexp_replace(url, f"^([^/]+/+){{{depth}}}", "")
    return F.url_decode(F.replace(relative_url, F.lit("+"), F.lit("%2B")))
