"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    charts,
    cleaning,
    clustering,
    comparisons,
    cycle,
    estimates,
    exploration,
    features,
    ingest,
    refresh,
    reports,
    scoring,
    segmentation,
    segments,
)

_MODULES = (
    ingest,
    cleaning,
    features,
    exploration,
    clustering,
    comparisons,
    scoring,
    segments,
    segmentation,
    charts,
    reports,
    refresh,
    cycle,
    estimates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
