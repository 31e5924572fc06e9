"""Jobs that read from input paths and write to output paths. Run them with `python -m claimscope`."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output table, summary metrics, and whether it fully succeeded."""

    table: DataFrame | None
    report: dict[str, Any] = field(default_factory=dict)
    ok: bool = True


def collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as dicts for a report. Its size must not grow with the data."""
    return [row.asDict(recursive=True) for row in summary.collect()]
