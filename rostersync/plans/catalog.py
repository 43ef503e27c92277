"""Registry of all jobs that run on an input directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rostersync.plans import (
    account_reports,
    accounts,
    deliveries,
    directory_reports,
    group_reports,
    groups,
    imports,
    learning,
    mappings,
    settling,
    snapshots,
    staff_reports,
    steps,
    sync,
)

Job = Callable[..., DataFrame]

MODULES = (
    sync,
    settling,
    deliveries,
    accounts,
    groups,
    snapshots,
    imports,
    mappings,
    account_reports,
    group_reports,
    directory_reports,
    staff_reports,
    learning,
    steps,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
