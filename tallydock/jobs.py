"""Discovery of the report, audit, merge and streaming jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydock import plans, streaming
from tallydock.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Job:
    """Wrapper for a function that takes ``(spark, data_dir)`` and returns a DataFrame."""

    function: Callable[..., DataFrame]

    @property
    def description(self) -> str:
        return inspect.getdoc(self.function)

    @property
    def defaults(self) -> dict[str, object]:
        """The job's configurable parameters, such as a report date, with their default values."""
        parameters = inspect.signature(self.function).parameters.values()
        return {
            param.name: param.default
            for param in parameters
            if param.default not in (param.empty, None)
        }

    def run(self, warehouse: Warehouse, data_dir: str, **settings: object) -> DataFrame:
        """Run the job and write its output to ``results.<name>``, alongside any tables the job writes itself."""
        if "warehouse_dir" in inspect.signature(self.function).parameters:
            settings["warehouse_dir"] = warehouse.location
        result = self.function(warehouse.spark, data_dir, **settings)
        with warehouse.draft() as transaction:
            return transaction.replace(f"results.{self.function.__name__}", result)


def discover_jobs() -> dict[str, Job]:
    """Return jobs keyed by name, in module order. Skip ``read_*`` functions, which only load job input."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith(("_", "read_"))
                ):
                    jobs[name] = Job(function)
    return jobs
