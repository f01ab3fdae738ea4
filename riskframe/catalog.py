"""All jobs by name, for the command line."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame

from riskframe import plans, streaming
from riskframe.streaming.job import StreamJob


def _iter_definitions() -> Iterator[Any]:
    for package in (plans, streaming):
        for found in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(found.name)).values()
            yield from (
                member
                for member in members
                if getattr(member, "__module__", None) == found.name
            )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every function that can be called as ``job(spark, input_dir, **options)``."""

    def without_default(function: Callable[..., Any]) -> list[str]:
        return [
            name
            for name, each in inspect.signature(function).parameters.items()
            if each.default is each.empty
        ]

    functions = filter(inspect.isfunction, _iter_definitions())
    return {
        job.__name__: job
        for job in functions
        if without_default(job) == ["spark", "input_dir", "options"]
    }


def stream_jobs() -> dict[str, type[StreamJob]]:
    """Every streaming job that can be started on an inbox."""
    classes = filter(inspect.isclass, _iter_definitions())
    return {
        job.name: job
        for job in classes
        if issubclass(job, StreamJob) and not inspect.isabstract(job)
    }
