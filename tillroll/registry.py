"""Registry of jobs by name, with access to their summaries, options and reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillroll import jobs, models, streaming
from tillroll.reports import affinity, audit, customers, retention, sales

Job = Callable[..., DataFrame]

PACKAGES = (audit, sales, customers, retention, affinity, jobs, streaming, models)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def get_job_options(job: Job) -> dict[str, object]:
    """Return the job's keyword-only arguments and their defaults."""
    return dict(job.__kwdefaults__ or {})


def get_job_sql(job: Job) -> str | None:
    """Return DuckDB SQL equivalent to the job with default arguments, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
