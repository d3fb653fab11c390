"""Column expressions for delimited text: splitting, validation and number parsing.

The record formats the jobs ingest come from Java-style ``String.split``, which
drops trailing empty fields.  Spark's ``split`` keeps them, so the helpers here
strip trailing separators first.  Everything is a native Spark expression, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits U+FF10..U+FF19, which Java's Integer.parseInt accepts as decimal digits.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

INT_TEXT = r"\A[+-]?[0-9０-９]+\z"
STRICT_INT_TEXT = r"\A-?[0-9]+\z"
ASCII_DIGITS_ONLY = r"\A[0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(line: Column | str, sep: str = ",") -> Column:
    """Remove every trailing separator (``a,b,,`` -> ``a,b``); a trailing
    carriage return is text, so ``a,\\r`` keeps its comma."""
    if len(sep) == 1:
        return F.rtrim(_col(line), F.lit(sep))
    return F.regexp_replace(_col(line), f"(?:{re.escape(sep)})+\\z", "")


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split like Java's ``String.split``: trailing empty fields are dropped,
    an empty text gives one empty field and a text of separators gives none."""
    line = _col(line)
    stripped = strip_trailing(line, sep)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def split_all(line: Column | str, sep: str = ",") -> Column:
    """Split keeping every field, trailing empty ones too."""
    return F.split(_col(line), re.escape(sep), -1)


def is_blank(line: Column | str) -> Column:
    """Empty or only white space, full-width and other Unicode spaces included."""
    return F.regexp_like(_col(line), F.lit(r"(?U)\A[\s\x1C-\x1F]*\z"))


def field(fields: Column, position: int) -> Column:
    """1-based field access that yields null past the end (safe under ANSI mode)."""
    return F.get(fields, position - 1)


def java_int(text: Column, target: str = "int") -> Column:
    """Parse integer text the way Java's ``parseInt``/``parseLong`` does for the
    inputs seen here: optional sign, decimal digits (full-width digits count),
    nothing else; null when malformed or out of range for ``target``."""
    ok = F.regexp_like(text, F.lit(INT_TEXT))
    ascii_text = F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS)
    return F.when(ok, ascii_text.try_cast(target))


def strict_int(text: Column, target: str = "int") -> Column:
    """Optional minus and ASCII digits only, in range for ``target``; else null."""
    return F.when(F.regexp_like(text, F.lit(STRICT_INT_TEXT)), text.try_cast(target))


def all_ascii_digits(text: Column) -> Column:
    """True when the text has only ASCII digits; the empty text passes."""
    return F.regexp_like(text, F.lit(ASCII_DIGITS_ONLY))
