"""Word counts over free text lines (``word_lines``).

Lines are tokenised on the single space character only: tabs and other white
space stay inside tokens, case and punctuation are kept, trailing empty tokens
are dropped, leading and inner empty tokens stay (``'a  b a '`` gives ``a``,
``''``, ``b``, ``a``).  An empty line gives one empty token and a line of only
spaces gives none.  Common words are hot keys, so running counts use the
skew-safe ordered scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import split_fields
from rillet.operators.ordered import Agg, ordered_scan
from rillet.sources.tables import read_table


def tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token: the line's other columns, ``pos`` (0-based) and ``word``."""
    others = [c for c in lines.columns if c != line]
    return lines.select(*others, F.posexplode(split_fields(line, " ")).alias("pos", "word"))


def word_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_lines")


def running_counts(lines: DataFrame, scan: Callable[..., DataFrame] = ordered_scan) -> DataFrame:
    """Running counts of the words of lines; ``scan`` may carry on from earlier lines."""
    counted = scan(tokens(lines.select("line_no", "line")), ["word"], ["line_no", "pos"], {"count": Agg("count", F.lit(1))})
    return counted.select("word", "line_no", F.col("pos").cast("int").alias("pos"), "count")


def running_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """At each token, how often that exact word has occurred so far (by line, then position)."""
    return running_counts(word_lines(spark, root))


_TOKENS_SQL = """
toks AS (
  SELECT line_no, arrived_at,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM word_lines
), tok AS (
  SELECT line_no, arrived_at, unnest(t) AS word, unnest(range(len(t))) AS pos FROM toks
)"""

RUNNING_WORD_COUNTS_SQL = "WITH " + _TOKENS_SQL + """
SELECT word, line_no, pos::INTEGER AS pos,
       row_number() OVER (PARTITION BY word ORDER BY line_no, pos)::BIGINT AS count
FROM tok
"""


def windowed_word_counts(spark: SparkSession, root: str, duration: str = "8 seconds") -> DataFrame:
    """Word counts per tumbling window of the lines' arrival clock."""
    toks = tokens(word_lines(spark, root).select("arrived_at", "line"))
    counted = toks.groupBy(F.window("arrived_at", duration).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


WINDOWED_WORD_COUNTS_SQL = "WITH " + _TOKENS_SQL + """
SELECT time_bucket(INTERVAL 8 SECOND, timezone('UTC', arrived_at), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 8 SECOND, timezone('UTC', arrived_at), TIMESTAMP '1970-01-01') + INTERVAL 8 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM tok GROUP BY 1, 2, 3
"""


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    toks = tokens(word_lines(spark, root).select("line"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_TOTALS_SQL = "WITH " + _TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word
"""
