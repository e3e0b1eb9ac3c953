"""Registry of the jobs exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from firmlake.plans.companies import jobs as companies
from firmlake.plans.crawl import jobs as crawl
from firmlake.plans.loads import jobs as loads
from firmlake.plans.models import jobs as models
from firmlake.plans.pages import jobs as pages
from firmlake.plans.records import jobs as records
from firmlake.plans.visits import jobs as visits
from firmlake.plans.worklists import jobs as worklists
from firmlake.streaming import jobs as streaming

JOB_MODULES = (
    crawl,
    worklists,
    pages,
    records,
    loads,
    visits,
    companies,
    models,
    streaming,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions defined in ``modules`` as jobs. Each takes a session and a snapshot directory."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*JOB_MODULES)
