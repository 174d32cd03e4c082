"""Registry of all jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stormwarden.plans import (
    alerting,
    climate,
    evaluation,
    exploration,
    geography,
    incremental,
    ingestion,
    learning,
    panel,
    preparation,
    risk_states,
    warning,
)

_JOB_MODULES = (
    warning,
    ingestion,
    preparation,
    exploration,
    geography,
    panel,
    climate,
    learning,
    evaluation,
    risk_states,
    alerting,
    incremental,
)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in _JOB_MODULES for name, job in _discover_jobs(module).items()
}
