"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language cuts an unknown text into the
longest phrases that the language's text holds.  The language that needs the
fewest phrases explains the text best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.common import ship_package
from rillet.sources.tables import read_table

#: Labelled text per language: the starts of so many documents, so many characters in all.
TRAIN_DOCS, TRAIN_CHARS = 200, 32_000
#: Characters of all languages together; with more than 32 languages, each has less.  A character takes about 400 bytes in every task.
ALL_CHARS = 32 * TRAIN_CHARS
#: Distinct characters that are told apart; all rarer ones count as one that no phrase goes across.
ALPHABET = 63
#: Texts are parsed in blocks of so many characters, side by side.
BLOCK = 512
#: Characters that are parsed at once.
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state != -1 and c not in moves[state]:
            moves[state][c] = new
            state = links[state]
        if state != -1:
            target = moves[state][c]
            if lengths[state] + 1 == lengths[target]:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while state != -1 and moves[state].get(c) == target:
                    moves[state][c] = copy
                    state = links[state]
        last = new
    return moves


class Parser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: dict[str, str]):
        """``samples``: text of each language."""
        self.languages = sorted(samples)
        length = min(TRAIN_CHARS, ALL_CHARS // max(len(samples), 1))
        samples = {x: samples[x][:length].lower() for x in self.languages}
        letters = np.concatenate([points(samples[x]) for x in self.languages]) if samples else np.zeros(0, np.uint32)
        # The longest match grows with the logarithm of the text it is looked for in, so phrases count less where that is short.
        sizes = np.log([max(len(samples[x]), 2) for x in self.languages])
        self.weights = sizes / sizes.max() if samples else sizes
        found, counts = np.unique(letters, return_counts=True)
        self.numbers = np.full(1 << 16, ALPHABET, np.uint8)
        self.numbers[found[np.argsort(-counts, kind="stable")][:ALPHABET]] = np.arange(min(len(found), ALPHABET))
        # Capital letters count as small ones.
        for c in map(chr, range(1 << 16)):
            low = c.lower()
            if low != c and len(low) == 1:
                self.numbers[ord(c)] = self.numbers[ord(low)]
        self.tables = []
        for x in self.languages:
            moves = suffix_automaton(self.numbers[points(samples[x])].tolist())
            # Where a phrase can't go on, the next starts with the same character: its state, marked by the lowest bit.
            width = ALPHABET + 1
            again = np.array([moves[0].get(c, 0) * width << 1 | 1 for c in range(width)], np.int32)
            table = np.tile(again, (len(moves), 1))
            for state, own in enumerate(moves):
                for c, target in own.items():
                    if c != ALPHABET:
                        table[state, c] = target * width << 1
            self.tables.append(table.ravel())

    def phrases(self, codes: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
        """Weighted phrases per language (row) and text, of blocks of codes (rows, padded by 255) of the texts ``doc``."""
        columns = np.ascontiguousarray(codes.T)
        inside = columns != 255
        columns = np.where(inside, columns, 0).astype(np.int32)
        out = np.zeros((len(self.tables), texts))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(doc), np.int32)
            count = np.ones(len(doc), np.int32)
            for step, there in zip(columns, inside):
                state = table[state + step]
                count += (state & 1) * there
                state >>= 1
            out[k] = np.bincount(doc, count, texts) * self.weights[k]
        return out


def points(text: str) -> np.ndarray:
    """Code points, those beyond the basic plane as one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)


def predicted(parser: Parser, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the best language (-1: none) and the score of each text."""
    codes = [parser.numbers[points(t)] for t in texts]
    sizes = np.array([len(c) for c in codes])
    blocks = -(-sizes // BLOCK)
    # Each text is laid out on whole rows of BLOCK codes.
    grid = np.full(int(blocks.sum()) * BLOCK, 255, np.uint8)
    at = 0
    for c, n in zip(codes, blocks.tolist()):
        grid[at : at + len(c)] = c
        at += n * BLOCK
    counts = parser.phrases(grid.reshape(-1, BLOCK), np.repeat(np.arange(len(texts)), blocks), len(texts))
    order = np.argsort(counts, axis=0, kind="stable")
    least = np.take_along_axis(counts, order, 0)
    score = 1 - least[0] / np.maximum(least[1], 1) if len(counts) > 1 else np.ones(len(texts))
    return order[0], score


def language_scores(
    docs: DataFrame, usable: str = "true", id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of each text.

    Languages are learned from up to ``TRAIN_DOCS`` documents each, of those
    that have a language and meet the SQL condition ``usable``; predictions look
    only at the text, and at all of it.

    Returns one row per input row: id, ``lang_pred`` and ``score``, from 0 (two
    languages explain the text equally well) towards 1.  A text that is null or
    has no letter gets ``und`` and 0; so does every text if no language can be
    learned.  Ties go to the first language by name.  Other columns are ignored.
    """
    spark = docs.sparkSession
    known = docs.where(f"`{lang_col}` IS NOT NULL AND `{text_col}` IS NOT NULL AND ({usable})")
    by_hash = Window.partitionBy("lang").orderBy("short", "draw", "id")
    sample = (
        known.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.left(text_col, F.lit(2 * TRAIN_CHARS // TRAIN_DOCS)).alias("text"))
        # Short texts only where a language has too few others.
        .withColumn("short", F.length("text") < 200)
        .withColumn("draw", F.xxhash64("id"))
        .withColumn("number", F.row_number().over(by_hash))
        .where(F.col("number") <= TRAIN_DOCS)
        .orderBy("lang", "number")
    )
    texts: dict[str, str] = {}
    for row in sample.select("lang", "text").toLocalIterator():
        texts[row.lang] = texts.get(row.lang, "") + row.text + "\n"
    parser = spark.sparkContext.broadcast(Parser(texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pc.fill_null(batch.column(1), "")
            letters = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(column):
                start = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, start + PIECE_CHARS, "right")))
                rows = slice(first, last)
                if parser.value.languages:
                    best, scores = predicted(parser.value, column[rows].to_pylist())
                    names = np.array([*parser.value.languages], object)[best]
                else:
                    names, scores = np.full(last - first, UNKNOWN, object), np.zeros(last - first)
                names = np.where(letters[rows], names, UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(names, pa.string()), pa.array(np.where(letters[rows], scores, 0.0))],
                    [id_col, "lang_pred", "score"],
                )
                first = last

    ship_package()
    rows = docs.select(docs[id_col], docs[text_col])
    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the labels, chosen by a checksum of the id, is held out."""
    held_out = "crc32(cast(doc_id AS string)) % 4 = 2"
    found = language_scores(read_table(spark, root, "documents"), usable=f"NOT {held_out}")
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score")
