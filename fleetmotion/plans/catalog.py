"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.plans import (
    files,
    jerk,
    models,
    motion,
    overview,
    quality,
    signals,
    streams,
    tables,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        files,
        overview,
        jerk,
        motion,
        quality,
        signals,
        tables,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
