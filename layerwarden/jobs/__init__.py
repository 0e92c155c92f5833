"""Built-in jobs for the CORE warehouse, which is described in ``layerwarden.jobs.core``.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. All jobs treat
``data_dir`` as read-only.

The ``.sql`` files next to the jobs are reference implementations in DuckDB SQL. They are used
only by the tests and are not installed with the package.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def _list_job_packages() -> list[str]:
    return [
        f"{__name__}.{mod.name}" for mod in pkgutil.iter_modules(__path__) if mod.ispkg
    ]


def all_jobs() -> dict[str, Job]:
    """Discover all job functions and return them keyed by name."""
    return {
        name: obj
        for package in _list_job_packages()
        for name, obj in vars(importlib.import_module(package)).items()
        if inspect.isfunction(obj)
        and obj.__module__ == package
        and not name.startswith("_")
    }
