"""Index of all plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugehouse.plans import (
    address_space,
    alarms,
    health,
    ingest,
    maintenance,
    models,
    readings,
    registry,
    series,
    streams,
)

_PLAN_MODULES = (
    address_space,
    ingest,
    registry,
    maintenance,
    readings,
    series,
    alarms,
    health,
    models,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
