"""User-defined aggregates in two phases, for logic the built-in functions lack.

``custom_aggregate`` takes the four parts of an aggregate - ``create`` an
empty accumulator, ``add`` a row's value, ``merge`` two accumulators,
``finish`` an accumulator into the result - and runs them the way Spark runs a
built-in aggregate: each input partition folds its rows into one accumulator
per key (map side, ``mapInPandas``), the partial accumulators are shuffled by
key, and each key merges its partials and finishes (``applyInPandas``).  A key
therefore never brings more than one accumulator per input partition to the
merge, however many rows it has.  Accumulators travel as JSON text, so they
must be JSON-serialisable values.

Prefer built-in aggregates (``sum``, ``count``, ``max_by`` ...) whenever they
express the logic; this path runs Python.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.enrich import ship_by_value


def custom_aggregate(df: DataFrame, keys: Sequence[str], value: str, *,
                     create: Callable[[], Any], add: Callable[[Any, Any], Any],
                     merge: Callable[[Any, Any], Any], finish: Callable[[Any], Any],
                     result_type: str, out: str = "result") -> DataFrame:
    """One row per key with ``out = finish(merge(partials))``."""
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    ship_by_value(create, add, merge, finish)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                k = tuple(None if (isinstance(x, float) and x != x) else x for x in k)
                acc = accs.get(k)
                accs[k] = add(create() if acc is None else acc, getattr(row, value))
        if accs:
            frame = pd.DataFrame([list(k) for k in accs], columns=keys)
            frame["__acc"] = [json.dumps(a) for a in accs.values()]
            yield frame

    def finish_group(group: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for text in group["__acc"]:
            acc = merge(acc, json.loads(text))
        row = {c: [group[c].iloc[0]] for c in keys}
        row[out] = [finish(acc)]
        return pd.DataFrame(row)

    staged = df.select(*keys, F.col(value))
    partial = staged.mapInPandas(partials, f"{key_schema}, __acc string")
    return partial.groupBy(*keys).applyInPandas(finish_group, f"{key_schema}, {out} {result_type}")
