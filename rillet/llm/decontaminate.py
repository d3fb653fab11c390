"""Benchmark decontamination with a positional inverted index over the training documents.

The index is split by document: each task indexes the words of its own
documents and looks up every benchmark phrase there, so neither texts nor
postings are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import hashed_words, ship_package, text_pieces
from rillet.sources.tables import read_table

#: Consecutive words that make a phrase; a shorter text is one phrase.
PHRASE_WORDS = 13
#: How far a word may stand from its place in a proximity match.
SLOP = 3
#: Benchmarks are held by every task; more words than this are refused.
MOST_ITEM_WORDS = 20_000_000
#: Bytes of text that are indexed at once.
SHARD_BYTES = 4 << 20

FOUND = "struct<n_words: bigint, n_hit: bigint, n_items: bigint, items_sha256: string, item_ids: array<{}>, n_near_items: bigint>"


class Phrases:
    """The distinct phrases of a benchmark: their words as numbers, and the items that hold them."""

    def __init__(self, items: list[tuple], words: int):
        texts = pa.array([t or "" for _, t in items], pa.string())
        self.ids = [i for i, _ in items]
        found: dict[tuple[int, ...], set[int]] = {}
        for first, offsets, data in text_pieces(texts):
            hashes, _, _, numbers = hashed_words(offsets, data)
            for k in range(len(offsets) - 1):
                own = hashes[numbers[k] : numbers[k + 1]].tolist()
                for i in range(max(1, len(own) - words + 1) if own else 0):
                    found.setdefault(tuple(own[i : i + words]), set()).add(first + k)
        self.vocabulary = np.unique(np.array([w for p in found for w in p], np.uint64))
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(p) for p in found], np.int64)
        # One row for each phrase; the number after the last word pads short ones.
        self.words = np.full((len(found), words), len(self.vocabulary), np.int64)
        for row, phrase in zip(self.words, found):
            row[: len(phrase)] = np.searchsorted(self.vocabulary, np.array(phrase, np.uint64))


class Postings:
    """Positions of each vocabulary word in a run of documents, in order."""

    def __init__(self, vocabulary: np.ndarray, hashes: np.ndarray, places: np.ndarray):
        near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[near] == hashes
        words, places = near[known], places[known]
        self.places = places[np.argsort(words, kind="stable")]
        self.counts = np.bincount(words, minlength=len(vocabulary))
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def of(self, word: int) -> np.ndarray:
        return self.places[self.starts[word] : self.starts[word + 1]]


def within(places: np.ndarray, wanted: np.ndarray, slop: int = 0) -> np.ndarray:
    """For each wanted position, whether ``places`` (sorted) has one at most ``slop`` away."""
    at = np.searchsorted(places, wanted - slop)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + slop)


def phrase_starts(phrases: Phrases, index: Postings, slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(phrase, exact starts, proximity starts)`` of the phrases that occur.

    Posting lists are intersected from the rarest word on, each shifted by the
    word's place in the phrase.
    """
    counts = np.append(index.counts, np.iinfo(np.int64).max)[phrases.words]
    for p in np.flatnonzero(counts.min(axis=1) > 0):
        order = np.argsort(counts[p], kind="stable")[: phrases.lengths[p]]
        near = index.of(phrases.words[p, order[0]]) - order[0]
        exact = near
        for k in order[1:]:
            places = index.of(phrases.words[p, k])
            if len(exact):
                exact = exact[within(places, exact + k)]
            near = near[within(places, near + k, slop)]
            if not len(near):
                break
        else:
            yield p, exact, near


def phrase_matches(
    docs: DataFrame,
    items: DataFrame,
    words: int = PHRASE_WORDS,
    slop: int = SLOP,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> Column:
    """The benchmark phrases in a text of ``docs``.

    A phrase is ``words`` consecutive words of an item, or all words of a
    shorter one.  The column is a struct of ``n_words``, ``n_hit`` (words inside exact matches, overlaps counted once), ``n_items``
    and ``item_ids`` (distinct items with an exact match, sorted as strings),
    ``items_sha256`` (digest of those ids joined by commas) and
    ``n_near_items`` (further items of which a phrase stands with every word at
    most ``slop`` places off).

    The benchmark goes to every task; one of more than ``MOST_ITEM_WORDS``
    words is refused, so split it.  Null and empty texts have no words; items
    without an id match but are not listed.
    """
    rows = items.select(items[item_id_col], items[item_text_col])
    size = rows.selectExpr(f"coalesce(sum(octet_length(`{item_text_col}`)), 0)").first()[0]
    if size > 2 * MOST_ITEM_WORDS:
        raise ValueError(f"the benchmark holds {size} bytes; match it in parts")
    phrases = Phrases([tuple(r) for r in rows.collect()], words)
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    item_kind = rows.schema[0].dataType.simpleString()
    listed_kind = pa.list_(pa.string() if item_kind == "string" else pa.int64())
    names = ["n_words", "n_hit", "n_items", "items_sha256", "item_ids", "n_near_items"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), listed_kind, pa.int64()]

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = shared.value
        for batch in batches:
            parts = []
            for _, offsets, data in text_pieces(batch, SHARD_BYTES):
                hashes, _, _, numbers = hashed_words(offsets, data)
                sizes = np.diff(numbers)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                # Documents stand so far apart that no phrase reaches from one to the next.
                gap = words + 2 * slop + 1
                places = np.arange(len(hashes)) + doc * gap
                hit = np.zeros(len(hashes) + 1, np.int64)
                exact_items: dict[int, set] = {}
                near_items: dict[int, set] = {}
                if len(phrases.vocabulary) and len(hashes):
                    for p, exact, near in phrase_starts(phrases, Postings(phrases.vocabulary, hashes, places), slop):
                        at = np.searchsorted(places, exact)
                        np.add.at(hit, at, 1)
                        np.add.at(hit, at + phrases.lengths[p], -1)
                        own = [phrases.ids[i] for i in phrases.items[p]]
                        for d in np.unique(doc[at]).tolist():
                            exact_items.setdefault(d, set()).update(own)
                        for d in np.unique(doc[np.minimum(np.searchsorted(places, near), len(doc) - 1)]).tolist():
                            near_items.setdefault(d, set()).update(own)
                inside = np.concatenate([[0], np.cumsum(np.cumsum(hit[:-1]) > 0)])
                listed = [sorted((i for i in exact_items.get(d, ()) if i is not None), key=str) for d in range(len(sizes))]
                columns = [
                    sizes, inside[numbers[1:]] - inside[numbers[:-1]],
                    [len(x) for x in listed],
                    [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in listed],
                    listed,
                    [len(near_items.get(d, set()) - exact_items.get(d, set())) for d in range(len(sizes))],
                ]
                parts.append(pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(zip(names, kinds))))

    ship_package()
    return F.arrow_udf(search, FOUND.format("string" if item_kind == "string" else "bigint"))(docs[text_col])


#: A text is contaminated if a twentieth of its words or more are benchmark phrases.
CONTAMINATED = "found.n_hit > 0 AND 20 * found.n_hit >= found.n_words"


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text; contaminated from a twentieth of its words on."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", phrase_matches(docs, read_table(spark, root, "benchmark")).alias("found"))
    return found.selectExpr(
        "doc_id", "found.n_words", "found.n_hit", "found.n_items", "found.items_sha256",
        f"{CONTAMINATED} AS contaminated", "found.n_near_items", "found.item_ids",
    )
