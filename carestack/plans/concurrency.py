"""Run independent Spark jobs of one stage side by side.

Each table of a stage is its own Spark job; submitting them from a few
driver threads lets small tables fill cores that a large one leaves idle.
Results keep the input order, and the first failure is raised after all
submitted jobs have finished, so a stage never marks itself complete early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

# Jobs of one stage submitted at the same time.
STAGE_PARALLELISM = 4


def run_side_by_side(items: Iterable[T], job: Callable[[T], R],
                     parallelism: int = STAGE_PARALLELISM) -> list[R]:
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [job(i) for i in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(job, i) for i in items]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
