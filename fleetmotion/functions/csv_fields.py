"""CSV field parsing for files whose columns must be resolved from each file's own header.

All functions take the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_INTEGER_PATTERN = r"^[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"') AND endswith({field}, '"'),
                  replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _fields(line: str) -> str:
    return f"""IF(contains({line}, '"'), regexp_extract_all({line} || ',', r'({_QUOTED_FIELD_PATTERN}|[^,]*+),'),
                  split({line}, ','))"""


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Only lines with quotes use the slower regex."""
    return F.expr(_fields(line))


def unquote(field: str) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    return F.expr(_unquote_sql(field))


def field_texts(line: str) -> Column:
    """Split a line into unquoted fields. This does not use codegen, so it is best for headers."""
    return F.expr(f"transform({_fields(line)}, field -> {_unquote_sql('field')})")


def quote(text: str) -> Column:
    """Format a CSV field, quoting it only if it contains a comma or quote. Null becomes empty."""
    return F.expr(
        f"""IF(contains({text}, ',') OR contains({text}, '"'),
                         '"' || replace({text}, '"', '""') || '"', coalesce({text}, ''))"""
    )


def to_text(text: str) -> Column:
    """Convert empty strings to null, without trimming whitespace."""
    return F.expr(f"IF({text} = '', NULL, {text})")


def to_integer(text: str) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return F.expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"
    )


def to_number(text: str) -> Column:
    """Parse a decimal string as a double, returning null if invalid and infinity on overflow.

    A plain cast would also accept ``NaN``, ``1f`` and hexadecimal, all of which are invalid here.
    """
    return F.expr(
        f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )
