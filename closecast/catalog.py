"""Discovery of all jobs and reports by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from closecast import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``plans`` and ``streaming`` whose first parameters are ``spark`` and ``input_dir``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                is_defined_in_module = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                )
                if is_defined_in_module and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "input_dir"]:
                    jobs_by_name[name] = function
    return jobs_by_name
