"""Load metrics, with helpers for logging and timing."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

logger = logging.getLogger("tallyhouse")


@dataclass(frozen=True)
class RowCounts:
    """Counts of rows changed and input rows skipped by a single table load."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    skipped: int = 0


def log_outcome[T](label: str, outcome: T) -> T:
    """Log a job's outcome prefixed with ``label`` and return the outcome unchanged."""
    logger.info("%s: %s", label, outcome)
    return outcome


def timed[T](step: Callable[[], T]) -> tuple[T, float]:
    """Run ``step`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    return step(), time.perf_counter() - start_time
