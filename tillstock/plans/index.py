"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstock.plans import (
    catalogue,
    estimates,
    extracts,
    outflow,
    predictions,
    quality,
    sales,
    stock,
)

_MODULES = (sales, stock, outflow, catalogue, quality, extracts, estimates, predictions)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
