"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.workspace import materialise


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null keys match each other.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Only the left key columns are kept.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row, avoiding a window's single partition per group.

    The aggregates are materialised first. Spark can then broadcast them if they are small, or
    otherwise apply skew join optimisation, which it cannot do directly after an aggregation.
    """
    return null_safe_join(df, materialise(df.groupBy(key).agg(*aggregates)), [key])
