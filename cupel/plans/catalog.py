"""All jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel.plans import (
    audits,
    dimensions,
    drills,
    estimates,
    facts,
    histories,
    ingestion,
    monitoring,
    refinement,
    releases,
    reports,
    risk,
    runs,
    scoring,
    streams,
)

_MODULES = (
    *(
        ingestion,
        refinement,
        dimensions,
        histories,
        facts,
        runs,
        releases,
        streams,
        drills,
    ),
    *(audits, monitoring, reports, risk, estimates, scoring),
)

# Every public function of these modules is a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """What a job takes besides the session and the folder of its inputs, with the defaults."""
    _, _, *further = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in further}


def get_job_description(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]
