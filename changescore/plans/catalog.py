"""Registry of ready-to-run jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from changescore.plans import (
    alerting,
    capture,
    change_audits,
    change_log,
    change_streams,
    features,
    logs,
    monitoring,
    scoring,
)

Job = Callable[..., DataFrame]

AREAS = (
    capture,
    change_log,
    change_audits,
    change_streams,
    features,
    scoring,
    monitoring,
    alerting,
    logs,
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs that run on a directory of input tables, keyed by name."""
    return {name: job for module in AREAS for name, job in jobs_in(module).items()}


def jobs_in(module: ModuleType) -> dict[str, Job]:
    """Return the public functions of a job module in definition order."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
