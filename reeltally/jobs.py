"""Job registry. A job is a public function in these modules whose first parameters are (spark, input_dir)."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reeltally.plans import (
    batch,
    breakdowns,
    budgets,
    cohorts,
    collaborations,
    director_profiles,
    estimates,
    file_audits,
    history,
    incremental,
    leaderboards,
    loading,
    predictions,
    recommendations,
    reports,
    scorecards,
    steps,
    table_audits,
    versions,
)
from reeltally.streaming import cohorts as cohort_streams
from reeltally.streaming import reports as report_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    batch,
    loading,
    file_audits,
    table_audits,
    cohorts,
    scorecards,
    leaderboards,
    breakdowns,
    budgets,
    incremental,
    history,
    versions,
    report_streams,
    cohort_streams,
    estimates,
    director_profiles,
    collaborations,
    recommendations,
    predictions,
    steps,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = discover_jobs(*JOB_MODULES)
