"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gigatlas.plans import (
    audits,
    countries,
    dashboard,
    discovery,
    forecasts,
    market,
    panels,
    preparation,
    rates,
    run,
    updates,
    warehouse,
)

_JOB_MODULES = (
    run,
    preparation,
    audits,
    warehouse,
    dashboard,
    panels,
    market,
    rates,
    countries,
    forecasts,
    discovery,
    updates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "data_dir", "settings"]
}


def accepts_out_dir(job_name: str) -> bool:
    """Return whether the job accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(JOBS[job_name]).parameters


def get_job_description(job_name: str) -> str:
    return inspect.getdoc(JOBS[job_name]).splitlines()[0]
