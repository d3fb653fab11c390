"""Mixing sources to target weights by iterative proportional fitting (raking)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.common import stored
from rillet.sources.tables import read_table

#: Shares of a margin's values are raised to this power when no target is given: below 1, small sources gain.
FLATTEN = 0.5
#: Passes over all margins, and after how many of them the cell table is written and read back.
ROUNDS, ROUNDS_A_PLAN = 12, 4
#: Share of all tokens that the sample shall hold.
KEEP = 0.5
MARGINS = ("source", "lang", "topic")


def words_in(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse subject read from the text's form: legal notices, tables, reports with numbers, or prose."""
    text = F.coalesce(text, F.lit(""))
    has = lambda *words: F.greatest(F.lit(False), *(F.contains(text, F.lit(w)) for w in words))
    return (
        F.when(has("License", "license", "Copyright", "All rights reserved"), "legal")
        .when(has(" | "), "table")
        .when(text.rlike("[0-9]{3}"), "figures")
        .otherwise("prose")
    )


def raked(cells: DataFrame, margins: Sequence[str], targets: Mapping[str, Mapping[str | None, float]]) -> DataFrame:
    """Fit a table of cells with ``tokens`` to target shares of each margin; adds ``weight``, the fitted share.

    Each pass scales the cells of every value of every margin to that value's
    target.  Targets that a margin lacks are its own shares, raised to
    ``FLATTEN`` and scaled to 1; a target for a value that no cell has is void.
    """
    everything = Window.partitionBy()
    cells = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(everything))
    wanted = []
    for m in margins:
        own = cells.groupBy(m).agg(F.sum("tokens").alias("own"))
        if m in targets:
            share = F.lit(0.0)
            for value, part in targets[m].items():
                share = F.when(F.col(m).eqNullSafe(F.lit(value)), F.lit(float(part))).otherwise(share)
        else:
            share = F.pow("own", F.lit(FLATTEN))
        own = own.withColumn("share", share)
        total = F.sum("share").over(everything)
        wanted.append(own.select(F.col(m).alias("value"), F.when(total > 0, F.col("share") / total).otherwise(0.0).alias(f"want_{m}")))
    for m, own in zip(margins, wanted):
        cells = cells.join(own, cells[m].eqNullSafe(own["value"]), "left").drop("value")
    cells = stored(cells, "mix-cells")
    for done in range(ROUNDS):
        for m in margins:
            now = F.sum("weight").over(Window.partitionBy(m))
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"want_{m}") / now).otherwise(0.0))
        if (done + 1) % ROUNDS_A_PLAN == 0:
            cells = stored(cells, "mix-cells")
    return cells.drop(*(f"want_{m}" for m in margins))


def calibrated(cells: DataFrame, keep: float) -> DataFrame:
    """Turn fitted weights into ``probability``, so that the expected sample holds ``keep`` of all tokens.

    A cell's probability is proportional to weight over tokens, at most 1; what
    full cells can't give is shared among the others in proportion.
    """
    order = Window.partitionBy().orderBy(F.desc("ratio"), *MARGINS)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("tokens").over(Window.partitionBy())
    return (
        cells.withColumn("ratio", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0))
        # The factor that would hold if just the cells before this one were taken whole.
        .withColumn("factor", (keep * total - F.coalesce(F.sum("tokens").over(before), F.lit(0))) / F.sum("weight").over(onwards))
        .withColumn("open", (F.col("factor") * F.col("ratio") < 1) & (F.col("ratio") > 0))
        .withColumn("factor", F.max(F.when(F.col("open"), F.struct(F.col("ratio"), F.col("factor")))).over(Window.partitionBy())["factor"])
        .withColumn("probability", F.when(F.col("open"), F.greatest(F.lit(0.0), F.col("factor") * F.col("ratio"))).when(F.col("ratio") > 0, 1.0).otherwise(0.0))
        .drop("ratio", "factor", "open")
    )


def mixed_sources(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
    keep: float = KEEP,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    topic_col: str | None = None,
) -> DataFrame:
    """Choose documents so that tokens meet target shares of source, language and topic.

    ``targets`` gives shares per margin (``source``, ``lang``, ``topic``); a
    margin without any is flattened towards equal shares.  Topics come from
    ``topic_col``, or from the text's form if there is none.  Tokens are summed
    per cell of the three, the cell table is raked to the margins, and each
    document is taken with its cell's calibrated probability.  The draw hashes
    the id and the text, so repeating a lost task draws the same documents.

    Returns one row per input row: id, source, lang, topic, tokens (words),
    probability, ``weight`` (1 / probability, null where that is 0) and
    ``sampled``.  Null source, language and topic are values of their own.  Texts
    without words have no tokens to weigh and are never sampled.  Rows that
    repeat id and text are sampled together.  Other columns are ignored.
    """
    rows = stored(
        docs.select(
            docs[id_col].alias("id"), docs["source"].alias("source"), docs["lang"].alias("lang"),
            (docs[topic_col] if topic_col else topic_of(docs[text_col])).alias("topic"), words_in(docs[text_col]).alias("tokens"),
            F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("draw"),
        ),
        "mix-rows",
    )
    cells = rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    cells = calibrated(raked(cells, MARGINS, targets or {}), keep).select(*(F.col(m).alias(f"of_{m}") for m in MARGINS), "probability")
    same = [rows[m].eqNullSafe(cells[f"of_{m}"]) for m in MARGINS]
    uniform = F.pmod("draw", F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0)
    return rows.join(cells, same[0] & same[1] & same[2], "left").select(
        F.col("id").alias(id_col), *MARGINS, "tokens",
        chance.alias("probability"),
        F.when(chance > 0, 1 / chance).alias("weight"),
        (uniform < chance).alias("sampled"),
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance in a mix with flattened source, language and topic shares, and whether it is drawn."""
    return mixed_sources(read_table(spark, root, "documents"))
