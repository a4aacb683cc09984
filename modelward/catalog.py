"""Registry of runnable jobs, built from each job module's ``__all__``."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.audit",
    "plans.training",
    "plans.scoring",
    "plans.evaluation",
    "plans.fairness",
    "plans.drift",
    "plans.retrieval",
    "plans.latency",
    "plans.indexing",
    "plans.text",
    "plans.deliveries",
    "plans.releases",
    "streaming.patients",
    "streaming.scores",
    "streaming.retrieval",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping of job name to job function, ordered by module."""
    modules = (import_module(f"modelward.{name}") for name in JOB_MODULES)
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }
