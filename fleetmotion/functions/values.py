"""Arithmetic on sensor values that never raises, whether ANSI mode is on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def rate_of_change(
    value_col: str, prev_value_col: str, time_col: str, prev_time_col: str
) -> Column:
    """Compute the change per unit of time since the previous value, given four column names.

    Return 0 if the previous value or time is null. Otherwise, a null value or equal times give null.
    """
    return F.expr(
        f"""IF({prev_value_col} IS NULL OR {prev_time_col} IS NULL, 0D,
                         try_divide({value_col} - {prev_value_col}, try_subtract({time_col}, {prev_time_col})))"""
    )


def stddev_or_zero(value: ColumnOrName) -> Column:
    """Aggregate to the sample standard deviation, or 0 for fewer than two values."""
    return F.coalesce(F.stddev_samp(value), F.lit(0.0))


def sorted_array_median(name: str) -> Column:
    """Return the median of each sorted, null-free array in a column, or null if it is empty."""
    lower_index = f"(size({name}) - 1) >> 1"
    upper_index = f"size({name}) >> 1"
    return F.expr(f"(get({name}, {lower_index}) + get({name}, {upper_index})) / 2")


def computed_once(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``value``.

    Spark pushes a filter below a projection by inlining the expressions it references, regardless
    of their cost. It cannot push a filter below the generator that produces its column.
    """
    return F.explode(F.array(value))
