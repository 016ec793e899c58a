"""Job registry. Each job takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.models import jobs as models
from martwright.plans import jobs as loads
from martwright.plans import steps
from martwright.quality import jobs as quality
from martwright.reports import jobs as reports
from martwright.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = {
    "loads": loads,
    "load steps": steps,
    "quality": quality,
    "reports": reports,
    "streams": streams,
    "models": models,
}

JOB_GROUPS: dict[str, dict[str, Job]] = {
    group: {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    for group, module in _JOB_MODULES.items()
}

JOBS: dict[str, Job] = {
    name: job for jobs in JOB_GROUPS.values() for name, job in jobs.items()
}
