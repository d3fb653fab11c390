"""Routing: filters per output, tags per row, first-match side outputs.

Each form tags rows in one pass over the input instead of scanning it once per
output.  ``tag_all`` gives a row every tag whose predicate it passes (so one
row can reach several outputs); ``tag_first`` gives it the first matching rule
only.  ``split_routes`` returns a dict of DataFrames for callers that want
separate outputs, and ``write_side_outputs`` writes them once, partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_all(df: DataFrame, predicates: dict[str, Column], out: str = "tag") -> DataFrame:
    """One row per (row, tag it earns); rows earning no tag vanish."""
    tags = F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in predicates.items()]))
    return df.select("*", F.explode(tags).alias(out))


def tag_first(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "output") -> DataFrame:
    """Tag with the first matching rule; rows matching none are dropped."""
    chain = None
    for name, predicate in rules:
        chain = F.when(predicate, F.lit(name)) if chain is None else chain.when(predicate, F.lit(name))
    return df.select("*", chain.alias(out)).where(F.col(out).isNotNull())


def split_routes(df: DataFrame, predicates: dict[str, Column]) -> dict[str, DataFrame]:
    """Independent filters, one DataFrame per route (each is lazily a filtered scan)."""
    return {name: df.where(p) for name, p in predicates.items()}


def write_side_outputs(tagged: DataFrame, path: str, tag: str = "output", mode: str = "overwrite") -> None:
    """Write every output in one pass, partitioned by the tag column."""
    tagged.write.mode(mode).partitionBy(tag).parquet(path)
