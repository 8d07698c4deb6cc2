"""Mergeable summary statistics that avoid rescanning historical data."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from fleetmotion.schemas import build_schema

MOMENTS_TYPE = build_schema(
    (["n"], LongType()), (["mean", "squares", "low", "high"], DoubleType())
)


class Moments(NamedTuple):
    """Count, mean, sum of squared deviations, minimum and maximum of a set of values."""

    n: int = 0
    mean: float | None = None
    squares: float | None = None
    low: float | None = None
    high: float | None = None

    @staticmethod
    def over(col_name: str, partition_cols: Sequence[str]) -> Column:
        """Compute a moments struct for ``col_name`` over a window on ``partition_cols``."""
        n, mean, variance, low, high = (
            f"{function}({col_name}) OVER (PARTITION BY {', '.join(partition_cols)})"
            for function in ("count", "avg", "var_pop", "min", "max")
        )
        return F.expr(f"""struct({n} AS n, {mean} AS mean, {variance} * {n} AS squares,
                                 {low} AS low, {high} AS high) AS {col_name}""")

    @staticmethod
    def pooled(col_name: str) -> Column:
        """Aggregate a column of moments structs, equivalent to reducing with ``merge``.

        The between-group sum of squares uses covariances rather than sums of squared means, to
        avoid catastrophic cancellation when the means are large and close together.
        """
        n = f"nullif({col_name}.n, 0)"
        mean = f"{col_name}.mean"
        pooled_mean = f"sum({n} * {mean}) / sum({n})"
        between_group_term = (
            f"covar_pop({n} * {mean}, {mean}) - {pooled_mean} * covar_pop({n}, {mean})"
        )
        sum_of_squares = f"sum({col_name}.squares) + count({mean}) * greatest({between_group_term}, 0)"
        min_max = f"min({col_name}.low), max({col_name}.high)"
        return F.expr(
            f"struct(sum({col_name}.n), {pooled_mean}, {sum_of_squares}, {min_max}) AS {col_name}"
        )

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of values (Chan, Golub and LeVeque, 1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * other.n / n,
            self.squares + other.squares + delta * delta * self.n * other.n / n,
            min(self.low, other.low),
            max(self.high, other.high),
        )

    @property
    def deviation(self) -> float | None:
        """The sample standard deviation, or None for fewer than two values."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None

    def __str__(self) -> str:
        return f"n={self.n} mean={self.mean} stddev={self.deviation} min={self.low} max={self.high}"
