"""Registry of predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import (
    analysis,
    dashboard,
    loading,
    maintenance,
    quality,
    staging,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (staging, loading, dashboard, quality, maintenance, streams, analysis)

# Register every public function defined in these modules as a job.
JOBS: dict[str, Job] = {
    name: job
    for module in AREAS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
