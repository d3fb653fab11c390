"""Enrichment by a slow external lookup with bounded concurrency and a timeout.

The lookup runs once per distinct key, not once per row: keys are
de-duplicated by Spark, each task calls the lookup for its keys through a
thread pool of ``concurrency`` workers, and the answers are joined back.  A
call running longer than ``timeout_s`` fails the task (and so the job, after
Spark's retries); no row is dropped or invented.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ship_by_value(*objects) -> None:
    """Serialise this library's functions by value so Python workers need not
    import the package (it may not be installed on the executors)."""
    for obj in objects:
        name = getattr(obj, "__module__", None)
        if name and name.split(".")[0] == __name__.split(".")[0] and name in sys.modules:
            cloudpickle.register_pickle_by_value(sys.modules[name])


class LookupTimeout(RuntimeError):
    """A lookup call exceeded its time limit."""


def _answers(keys: list, lookup: Callable[[str], str], concurrency: int, timeout_s: float) -> list:
    started: dict[int, float] = {}

    def call(i: int, key):
        started[i] = time.monotonic()
        return lookup(key)

    pool = ThreadPoolExecutor(max_workers=concurrency)
    try:
        futures = [pool.submit(call, i, k) for i, k in enumerate(keys)]
        while True:
            waiting = wait(futures, timeout=0.05).not_done
            now = time.monotonic()
            for i, future in enumerate(futures):
                if future in waiting and i in started and now - started[i] > timeout_s:
                    raise LookupTimeout(f"lookup of {keys[i]!r} exceeded {timeout_s} s")
            if not waiting:
                return [f.result() for f in futures]
    finally:
        # A call that never returns must not hold up the task's failure.
        pool.shutdown(wait=False, cancel_futures=True)


def async_lookup(df: DataFrame, key: str, out: str, lookup_factory: Callable[[], Callable[[str], str]], *,
                 concurrency: int = 8, timeout_s: float = 20.0, tasks: int = 16) -> DataFrame:
    """Add ``out`` = lookup(``key``) to every row, calling the lookup once per distinct key.

    ``lookup_factory`` runs on the executors and returns the lookup callable
    (a client created once per task).  Keys are spread over ``tasks`` tasks with
    ``concurrency`` calls each, however little data they are.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().repartition(tasks, key)
    ship_by_value(_answers, lookup_factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = lookup_factory()
        for batch in batches:
            values = batch[key].tolist()
            yield pd.DataFrame({key: values, out: _answers(values, lookup, concurrency, timeout_s)})

    answered = keys.mapInPandas(run, f"{key} string, {out} string")
    return df.join(answered, key, "left")
