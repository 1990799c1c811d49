"""Registry of the library's queries and jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast import jobs, plans, streaming

Task = Callable[..., DataFrame]


def discover_tasks() -> dict[str, Task]:
    """Find the public `(spark, folder, ...)` functions in `plans`, `jobs` and `streaming`."""
    tasks = {}
    for package in (plans, jobs, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            tasks |= {
                name: function for name, function in functions if _is_task(function)
            }
    return dict(sorted(tasks.items()))


def accepts_output_folder(task: Task) -> bool:
    return "output_folder" in inspect.signature(task).parameters


def get_task_summary(task: Task) -> str:
    return inspect.getdoc(task).splitlines()[0]


def _is_task(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "folder"] and not function.__name__.startswith(
        "_"
    )
