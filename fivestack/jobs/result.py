"""Result type and completion logging for batch jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("fivestack.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, counters and validation status."""

    rows: DataFrame
    counters: Mapping[str, int]
    passed: bool = True


def finish_job(
    job_name: str, df: DataFrame, counters: Mapping[str, int], passed: bool = True
) -> JobResult:
    """Log the job's status and counters, and return its ``JobResult``."""
    counter_summary = ", ".join(f"{name}={value}" for name, value in counters.items())
    if passed:
        log.info("%s succeeded: %s", job_name, counter_summary)
    else:
        log.warning(
            "%s found that the data fails its check: %s", job_name, counter_summary
        )
    return JobResult(df, counters, passed)
