"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from fitloom import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``fitloom.plans`` and ``fitloom.streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first two parameters are ``(spark, data_dir)``."""
    funcs = {
        name: f
        for name, f in vars(module).items()
        if inspect.isfunction(f) and f.__module__ == module.__name__
    }
    return {
        name: func
        for name, func in funcs.items()
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def load_reference_sql(package: ModuleType, name: str) -> str:
    """Load a DuckDB reference query from the package's ``sql/<name>.sql``."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text()
