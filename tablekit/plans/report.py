"""Results of jobs that have side outputs (metrics, coefficients, timings)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


def report(job: str, figures: object) -> None:
    """Print what a job reports beside its rows."""
    print(f"{job}: {figures}")


@dataclass
class JobResult:
    """The rows a job returns plus the figures it reports on the side."""

    frame: DataFrame
    report: dict = field(default_factory=dict)

    def logged(self, job: str) -> DataFrame:
        """Print the report under the job's name and return the rows."""
        report(job, self.report)
        return self.frame
