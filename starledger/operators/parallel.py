"""Run independent Spark jobs at the same time.

Spark accepts jobs from several driver threads and schedules their tasks on
the same executors, so independent writes (the four dimensions of a load, the
tables of a report run) overlap instead of waiting for each other's last,
often small, stages.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run every task, at most ``max_workers`` at once; re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
