"""Running independent Spark jobs at the same time.

Building six dimensions, checking them and writing them are independent
jobs, each too small to fill the cluster.  Submitting them from a few driver
threads lets Spark schedule their tasks side by side.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

T = TypeVar("T")
log = logging.getLogger("starmart")


def run_all(tasks: dict[str, Callable[[], T]], workers: int = 8) -> dict[str, T]:
    """Run every task, at most ``workers`` at once; results by task name.

    The first failure is raised after all tasks have ended.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@contextmanager
def step(label: str):
    """Log how long a step of a plan took (logger ``starmart``, level INFO)."""
    start = time.perf_counter()
    try:
        yield
    finally:
        log.info("%s: %.2fs", label, time.perf_counter() - start)
