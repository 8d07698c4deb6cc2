"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``; empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


class PassthroughColumns:
    """The input columns that an operator passes through to its result.

    Columns get temporary positional aliases to avoid conflicts caused by intermediate columns or
    by unusual or duplicate input names. ``keep`` limits them to the given names; None keeps all.
    """

    def __init__(
        self,
        rows: DataFrame,
        output_cols: Sequence[str],
        keep: Collection[str] | None = None,
    ):
        replaced_cols = {name.lower() for name in output_cols}
        self._rows, self._outputs = rows, output_cols
        self._positional = [f"carried_{i}" for i in range(len(rows.columns))]
        self._original = {
            alias: name
            for alias, name in zip(self._positional, rows.columns, strict=True)
            if name.lower() not in replaced_cols and (keep is None or name in keep)
        }

    @property
    def names(self) -> list[str]:
        """The temporary aliases of the passthrough columns."""
        return list(self._original)

    def beside(self, **inputs: Column) -> DataFrame:
        """Select the aliased passthrough columns and ``inputs`` computed from the original ones."""
        extended_df = self._rows.select("*", *inputs.values()).toDF(
            *self._positional, *inputs
        )
        return extended_df.select(*self._original, *inputs)

    def restore(self, result: DataFrame) -> DataFrame:
        """Select the passthrough columns under their original names, then the output columns."""
        original_cols = [
            F.col(alias).alias(name) for alias, name in self._original.items()
        ]
        return result.select(*original_cols, *self._outputs)
