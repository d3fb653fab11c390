"""Text and CSV files as sources and sinks.

Schemas are always declared, never inferred.  The CSV options keep text
exact: no white-space trimming on either side, nulls written as ``NULL_MARKER``
and empty strings quoted, so both read back as they were.  Line ends and
backslashes inside a text are written as ``ESCAPES``, so a record is always one
line and no text looks like a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = r"\N"
EXACT_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "escape": '"',
}
# The backslash comes first when writing and last when reading.
ESCAPES = {"\\": r"\s", "\r": r"\r", "\n": r"\n"}
WRITE_ONLY = {"emptyValue": '""'}


def _replaced(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Replace texts, pair by pair, in all string columns."""
    columns = []
    for name, kind in df.dtypes:
        column = df[name]
        if kind == "string":
            for old, new in pairs:
                column = F.replace(column, F.lit(old), F.lit(new))
        columns.append(column.alias(name))
    return df.select(*columns)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value`` (batch)."""
    return spark.read.text(path)


def text_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """One row per line in column ``value`` (stream over a folder of text files)."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", escaped: bool = False) -> DataFrame:
    """Typed CSV with a declared schema; ``escaped`` for files that ``write_csv`` wrote, whose texts hold ``ESCAPES``."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", "false")
    for key, value in EXACT_CSV.items():
        reader = reader.option(key, value)
    rows = reader.csv(path)
    return _replaced(rows, [(b, a) for a, b in reversed(ESCAPES.items())]) if escaped else rows


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Comma-separated sink; ``mode`` overwrite replaces earlier output."""
    writer = _replaced(df, list(ESCAPES.items())).write.mode(mode).option("sep", sep).option("header", "false")
    for key, value in {**EXACT_CSV, **WRITE_ONLY}.items():
        writer = writer.option(key, value)
    writer.csv(path)
