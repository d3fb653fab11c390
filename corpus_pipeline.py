"""Prepare the documents table for training: clean, de-duplicate, decontaminate and mix.

Each stage takes what the one before it kept and returns rows of the same
columns.  Between the first stage and the last, each row has a number of its own
in a further, last column, by which the stages choose: document ids may repeat
or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.llm.decontaminate import CONTAMINATED, phrase_matches
from rillet.llm.exact_copies import exact_copies
from rillet.llm.mixing import mixed_sources
from rillet.llm.near_copies import near_copies
from rillet.llm.quality import quality_of
from rillet.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if a column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def row_column(docs: DataFrame) -> str:
    """The name of the column with the row numbers."""
    return docs.columns[-1]


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row numbers are not among those of ``rows``."""
    row = row_column(docs)
    dropped = rows.select(rows[row].alias("dropped_row"))
    return docs.join(dropped, docs[row] == dropped["dropped_row"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts, with row numbers, which hold once this table is written."""
    good = docs.where(quality_of(docs, read_table(spark, root, "labels")) >= 0.5)
    return good.withColumn(free_name(docs, "row_number"), F.monotonically_increasing_id())


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_copies(docs, id_col=row_column(docs)).where("NOT kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the first one."""
    row = row_column(docs)
    return without(docs, near_copies(docs, id_col=row).where(f"{row} != group_id"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    items = read_table(spark, root, "benchmark")
    found = free_name(docs, "benchmark_phrases")
    contaminated = F.expr(CONTAMINATED.replace("found.", f"{found}."))
    return docs.withColumn(found, phrase_matches(docs, items)).where(~contaminated).drop(found)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample that brings sources, languages and topics closer to equal shares, without row numbers."""
    return without(docs, mixed_sources(docs, id_col=row_column(docs)).where("NOT sampled")).drop(row_column(docs))


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmarks", clean_of_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training documents: all stages in order, each result written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
