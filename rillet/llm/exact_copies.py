"""Exact de-duplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.sources.tables import read_table

#: Characters that do not count when texts are compared: tab to carriage return, and space.
IGNORED = "\t\n\x0b\x0c\r "
PREFIX_CHARS = 64

#: The same result stated in SQL.
EXACT_COPIES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM bare
WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def bare(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts that are equal but for white space, and choose which row of each group stays.

    Returns one row per input row: the id, ``keep_id`` (the group's longest
    original text by code points, then smallest id), ``group_size``, ``kept``
    and ``text_sha256``, the digest of the text without white space.

    One scan writes each row's length, prefix hash and digest; the texts
    themselves are never shuffled.  Rows alone in their length, or in their
    length and prefix hash, are settled from those two columns; digests are
    compared only for the rest.  Groups are counted with partial sums on the
    map side, so copies of one text may be any share of the rows.

    Null and empty texts equal each other.  Rows that repeat an id and its text
    stay or go together; a null id is kept only where no other id is there.
    Other columns are ignored.
    """
    text = bare(docs[text_col])
    prints = stored(
        docs.select(
            docs[id_col].alias("id"),
            F.char_length(F.coalesce(docs[text_col], F.lit(""))).alias("chars"),
            text.alias("bare"),
        ).select(
            "id", "chars",
            F.octet_length("bare").alias("length"),
            F.xxhash64(F.left("bare", F.lit(PREFIX_CHARS))).alias("prefix"),
            F.sha2("bare", 256).alias("digest"),
        ),
        "exact-copies",
    )
    shared = lambda rows, *keys: rows.groupBy(*keys).count().where("count > 1").drop("count")
    lengths = shared(prints, "length")
    prefixes = shared(prints.join(lengths, "length", "left_semi"), "length", "prefix")
    groups = (
        prints.join(prefixes, ["length", "prefix"], "left_semi")
        .groupBy("digest")
        .agg(F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id")).alias("best"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("best.id").alias("best_id"), "n")
    )
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("best_id"))
    return prints.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents and the one that stays of each."""
    return exact_copies(read_table(spark, root, "documents"))
