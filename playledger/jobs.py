"""Discovery of runnable jobs and reports."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from playledger import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions in ``plans`` and ``streaming``, by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: func
        for name, func in sorted(dict(functions).items())
        if _is_job(name, func)
    }
