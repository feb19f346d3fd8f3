"""Run reports: short job summaries, such as row counts per reason or per year.

Reports are buffered for :func:`drain_reports` and logged at INFO level on the ``wickline`` logger.
"""

import logging
from collections import deque
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

LOG = logging.getLogger("wickline")


class Report(NamedTuple):
    """A report's title and summary rows."""

    title: str
    rows: list[dict[str, Any]]


_PENDING_REPORTS: deque[Report] = deque(maxlen=1000)


def _emit_report(title: str, rows: list[dict[str, Any]]) -> None:
    _PENDING_REPORTS.append(Report(title, rows))
    for row in rows:
        LOG.info("%s: %s", title, row)


def report(title: str, summary: DataFrame) -> None:
    """Collect a summary to the driver and report it. Its row count must not grow with the data."""
    _emit_report(title, [row.asDict() for row in summary.collect()])


def report_counts(title: str, **counts: int) -> None:
    """Report named row counts."""
    _emit_report(title, [counts])


def drain_reports() -> list[Report]:
    """Return and clear this process's buffered reports (at most the latest 1000), oldest first."""
    return [_PENDING_REPORTS.popleft() for _ in range(len(_PENDING_REPORTS))]
