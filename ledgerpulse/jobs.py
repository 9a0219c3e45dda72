"""Job discovery. A job is any public function with the signature `(spark, source, ...)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "upkeep", "reports", "streaming", "learning")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (
        importlib.import_module(f"ledgerpulse.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(name, member)
            }
    return jobs


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
