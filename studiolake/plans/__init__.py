"""Registry of published reports. Each takes a SparkSession and a source and returns a DataFrame.

The source is a directory of Parquet tables, a ``Sources`` instance, or a ``Star``. Pass a ``Star``
to set the policy, or use ``stored.load_star_from_warehouse`` to report from a persisted warehouse.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from studiolake.plans import (
    churn,
    dashboard,
    engagement,
    operations,
    quality,
    retention,
    revenue,
    tables,
)
from studiolake.plans.star import Star

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        tables,
        engagement,
        retention,
        churn,
        operations,
        revenue,
        dashboard,
        quality,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "source" in inspect.signature(function).parameters
}

__all__ = ["REPORTS", "Star"]
