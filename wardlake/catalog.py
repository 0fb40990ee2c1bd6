"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the `JOBS` of every `wardlake.plans` and `wardlake.streaming` module, by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def publishes_output(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job publishes to a lake in addition to returning its result."""
    return "lake_dir" in inspect.signature(job).parameters
