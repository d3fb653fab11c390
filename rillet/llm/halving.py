"""Repeated strings around places that very many texts have in common.

A passage in a third of all documents gives places whose surroundings are too
many for one task.  The strings that cover such a place differ only in how far
ahead of it they start.  Those distances are halved step by step: places meet
only by hashes, equal surroundings go on as one row, and rows without a partner
drop out, so no task holds the places of a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import stored

#: Both halves of the distances ``low`` to ``high``.  What all strings of a half have in common goes from the bytes
#: on either side into the hash; a row without those bytes has no such string.
HALVES = """inline(array(
    named_struct('low', low, 'high', middle, 'needs', high - middle, 'has', octet_length(ahead),
        'shared', substring(ahead, 1, high - middle),
        'back', substring(back, 1, middle - low), 'ahead', substring(ahead, high - middle + 1)),
    named_struct('low', middle + 1, 'high', high, 'needs', middle + 1 - low, 'has', octet_length(back),
        'shared', substring(back, 1, middle + 1 - low),
        'back', substring(back, middle + 2 - low), 'ahead', substring(ahead, 1, high - middle - 1))))"""
#: The distances at which the text has a whole string.
NEAREST, FARTHEST = "greatest(low, high - octet_length(ahead))", "least(high, low + octet_length(back))"


def spans_by_halving(places: DataFrame, length: int, farthest: int) -> DataFrame:
    """The repeated strings of ``length`` bytes that start up to ``farthest`` bytes ahead of a place.

    ``places`` has a ``hash`` of the ``length - farthest`` bytes from the place
    on, ``row``, ``place``, ``back`` (up to ``farthest`` bytes before it, going
    back) and ``ahead`` (as many after the hashed ones).  Returns ``row``,
    ``start`` and ``end`` of stretches that such strings cover.
    """
    rows = places.selectExpr("hash", "hash AS known", "row", "place", f"0 AS low", f"{farthest} AS high", "back", "ahead")
    found = []
    while True:
        rows = rows.where(f"{NEAREST} <= {FARTHEST}").withColumn("all", F.xxhash64("known", "back", "ahead"))
        alike = rows.groupBy("hash", "known", "all").agg(
            F.count("*").alias("copies"), F.first(F.struct("row", "place", "low", "high", "back", "ahead")).alias("one")
        )
        alike = stored(alike, "alike")
        # Where everything around two places is equal, each of their strings repeats.
        copied = alike.where("copies > 1").select("hash", "known", "all")
        covered = rows.where("row IS NOT NULL").selectExpr(
            "hash", "known", "all", "row", f"place - {FARTHEST} AS start", f"place - {NEAREST} + {length} AS end"
        )
        found.append(covered.join(copied, ["hash", "known", "all"], "left_semi").select("row", "start", "end"))
        mixed = alike.groupBy("hash", "known").agg(F.count("*").alias("kinds")).where("kinds > 1").select("hash", "known")
        # Written, its size is known: while it is small, the bytes need no exchange.
        mixed = stored(mixed, "mixed")
        if mixed.isEmpty():
            return reduce(DataFrame.union, found)
        # One row stands for all equal ones; they are found already, so it needs no place.
        rest = alike.join(mixed, ["hash", "known"], "left_semi").selectExpr(
            "hash", "known", "if(copies = 1, one.row, NULL) AS row", "one.place", "one.low", "one.high", "one.back", "one.ahead",
            "cast((one.low + one.high) div 2 AS int) AS middle",
        )
        halves = rest.select("hash", "known", "row", "place", F.expr(HALVES)).where("has >= needs")
        rows = halves.select("hash", F.xxhash64("known", "low", "shared").alias("known"), "row", "place", "low", "high", "back", "ahead")
