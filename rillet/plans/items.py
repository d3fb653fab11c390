"""Jobs over the catalog item stream (``catalog_items``): a parity self-join and
lookup enrichment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.enrich import async_lookup
from rillet.sources.tables import read_table

# Separator the stand-in lookup puts between the two copies of the name (an em dash).
STANDIN_SEPARATOR = "—"


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_items")


def parity_join(items: DataFrame, within: str | None = None) -> DataFrame:
    """Even ids (side a) inner-joined with odd ids (side b) on exact name.

    Without a time bound every pair of a name's even and odd rows is a result,
    and the state of a stream keeps every row.  With ``within``, such as
    ``1 hour``, only rows that arrived at most so far apart are pairs; a stream
    with a watermark on ``arrived_at`` then forgets rows beyond it.
    """
    a = items.where(F.pmod(F.col("id"), F.lit(2)) == 0).select(
        F.col("id").alias("aid"), F.col("name").alias("aname"), F.col("seq").alias("a_seq"), *([F.col("arrived_at").alias("a_at")] if within else []))
    b = items.where(F.pmod(F.col("id"), F.lit(2)) == 1).select(
        F.col("id").alias("bid"), F.col("name").alias("bname"), F.col("seq").alias("b_seq"), *([F.col("arrived_at").alias("b_at")] if within else []))
    pairs = a["aname"] == b["bname"]
    if within:
        pairs &= F.expr(f"b_at BETWEEN a_at - INTERVAL {within} AND a_at + INTERVAL {within}")
    joined = a.join(b, pairs, "inner")
    return joined.select("aid", "aname", "bid", "bname", "a_seq", "b_seq")


def item_parity_self_join(spark: SparkSession, root: str) -> DataFrame:
    """Even-id and odd-id items joined on name, every matching pair."""
    return parity_join(catalog_items(spark, root))


ITEM_PARITY_SELF_JOIN_SQL = """
SELECT a.id AS aid, a.name AS aname, b.id AS bid, b.name AS bname, a.seq AS a_seq, b.seq AS b_seq
FROM catalog_items a JOIN catalog_items b ON a.name = b.name
WHERE a.id % 2 = 0 AND b.id % 2 = 1
"""


def standin_lookup() -> Callable[[str], str]:
    """The stand-in slow service used for checking: ``name + '—' + name``."""

    def lookup(name: str) -> str:
        return f"{name}{STANDIN_SEPARATOR}{name}"

    return lookup


def async_lookup_enrich(spark: SparkSession, root: str, lookup_factory: Callable[[], Callable[[str], str]] = standin_lookup,
                        concurrency: int = 8, timeout_s: float = 20.0) -> DataFrame:
    """Each item with the lookup's answer for its name (one call per distinct name)."""
    items = catalog_items(spark, root).select("seq", "name")
    enriched = async_lookup(items, "name", "looked_up", lookup_factory, concurrency=concurrency, timeout_s=timeout_s)
    return enriched.select("seq", "name", "looked_up")


ASYNC_LOOKUP_ENRICH_SQL = "SELECT seq, name, name || '—' || name AS looked_up FROM catalog_items"
