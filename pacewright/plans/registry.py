"""Job registry used by the CLI and schedulers to look up jobs by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pacewright import plans

Job = Callable[..., DataFrame]

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
