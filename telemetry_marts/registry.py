"""Job registry used by the CLI and schedulers to look up jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from telemetry_marts.streaming.collector import CollectorLag
from telemetry_marts.streaming.live_results import DASHBOARD_STREAMS
from telemetry_marts.streaming.runner import StreamJob

JOB_PACKAGES = ("plans", "sources", "incremental", "reports", "models", "streaming")

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job for job in (*DASHBOARD_STREAMS, CollectorLag)
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions callable as ``job(spark, source)`` that return a DataFrame."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"telemetry_marts.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                ):
                    if not name.startswith("_") and _is_batch_job(function):
                        jobs[name] = function
    return jobs


def get_job_summary(job: Callable[..., object]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def _is_batch_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )
