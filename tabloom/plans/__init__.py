"""The workbench's batch jobs.

Each takes a session and the folder of the input tables, and returns a DataFrame. A job that stores something also
takes a ``workspace`` folder; without one it uses a new folder under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabloom.session import apply_tuning_defaults

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Run a function on a tuned session, and offer it on the command line with its parameters as options."""

    @wraps(function)
    def run(
        spark: SparkSession, data_dir: str, *arguments: Any, **options: Any
    ) -> DataFrame:
        return function(apply_tuning_defaults(spark), data_dir, *arguments, **options)

    JOBS[function.__name__] = run
    return run
