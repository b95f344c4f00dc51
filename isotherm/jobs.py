"""Discovery of the library's batch and streaming jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from isotherm import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name.

    A job is a public function in ``plans`` or ``streaming`` whose first two parameters are
    ``(spark, source)``.
    """
    modules = (
        import_module(module_info.name)
        for package in (streaming, plans)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
