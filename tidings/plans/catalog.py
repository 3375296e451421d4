"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidings.plans import (
    dashboards,
    hashtags,
    ingest,
    learning,
    people,
    recovery,
    sentiment,
    streams,
    topics,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    ingest,
    streams,
    dashboards,
    topics,
    sentiment,
    hashtags,
    people,
    upkeep,
    learning,
    recovery,
)

JOBS: dict[str, Job] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return (job.__doc__ or "").partition("\n")[0]
