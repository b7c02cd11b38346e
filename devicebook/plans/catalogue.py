"""Registry of available jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from devicebook.plans import (
    estimates,
    journeys,
    learning,
    loading,
    maintenance,
    monitoring,
    refresh,
    rules,
    streams,
    traffic,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    refresh,
    maintenance,
    loading,
    monitoring,
    rules,
    traffic,
    journeys,
    streams,
    estimates,
    learning,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
