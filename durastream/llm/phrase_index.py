"""A positional inverted index over documents, and phrase and proximity search in it.

The index is split by documents: each row holds the postings of one segment, about two megabytes of
text, with every term's word positions in order.  A phrase is found segment by segment: its rarest
term's positions, moved back by the term's place in the phrase, are the candidates, and the lists of the
other terms, from rare to common, are intersected with them.  No posting is shuffled, so a frequent term or a
passage that fills a third of the corpus costs no more than any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from durastream.llm import texts as tx
from durastream.llm.frames import saved
from durastream.streaming.runner import query_settings

#: Text that one segment of the index holds; a longer text has a segment of its own.
SEGMENT_BYTES = 1 << 21
#: Query texts are sent to the tasks in blocks of about this size.
BLOCK_BYTES = 8_000_000
#: Candidate positions that are intersected at once.
CANDIDATES = 1_000_000
#: A segment is a row of several megabytes.  Parquet's writer would hold a hundred before it first looks at their size.
FEW_ROWS_WRITTEN = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 1 << 24}
#: Spark would send all segments of a partition to Python at once.
FEW_ROWS_READ = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", "spark.sql.parquet.columnarReaderBatchSize": "1"}


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment.  Words are runs of ASCII letters, digits and all other characters, in lower case.

    ``keys`` and ``ends`` list the segment's documents and the position after the last word of each;
    ``positions`` holds the postings of all ``terms``, cut at ``cuts``.  Rows with equal keys stay
    apart; a null text has no words.  The table may be saved and searched again for later queries.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in tx.slices(batch.column(1), SEGMENT_BYTES):
                words = tx.Texts(part).runs(tx.LETTERS_AND_DIGITS, lower=True)
                ids, terms = words.ids()
                order = np.sort(ids * len(words) + np.arange(len(words)))
                row = {
                    "segment": uuid.uuid4().hex,
                    "keys": batch.column(0).slice(done, len(part)),
                    "ends": words.first[1:].astype(np.int32),
                    "terms": terms.cast(pa.string()),
                    "cuts": np.append(0, np.cumsum(np.bincount(ids, minlength=len(terms)))).astype(np.int32),
                    "positions": (order % max(len(words), 1)).astype(np.int32),
                }
                done += len(part)
                one = lambda values: pa.ListArray.from_arrays([0, len(values)], pa.array(values))
                yield pa.RecordBatch.from_pydict({name: pa.array([v]) if name == "segment" else one(v) for name, v in row.items()})

    schema = f"segment string, keys array<{key_type}>, ends array<int>, terms array<string>, cuts array<int>, positions array<int>"
    return documents.select(key, text).mapInArrow(segments, schema)


def saved_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index, saved so that a task holds few segments at a time, however many are in its partition."""
    return saved(build_index(documents, key, text), "phrase-index", **FEW_ROWS_WRITTEN)


@dataclass
class Phrases:
    """The windows of a block of query items, as rows of word numbers; -1 fills up short rows."""

    words: pa.Array
    windows: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "Phrases":
        found = tx.Texts(texts).runs(tx.LETTERS_AND_DIGITS, lower=True)
        ids, words = found.ids()
        starts = np.flatnonzero(np.arange(len(found)) + window <= found.first[1:][found.text])
        short = np.flatnonzero((found.counts > 0) & (found.counts < window))
        starts = np.concatenate([starts, found.first[short]])
        places = starts[:, None] + np.arange(window)
        items = found.text[starts]
        inside = places < found.first[1:][items][:, None]
        padded = np.append(ids, -1)
        windows = np.column_stack([np.where(inside, padded[np.minimum(places, len(ids))], -1), items])
        windows = np.unique(windows, axis=0)
        return cls(words, windows[:, :-1], windows[:, -1])

    def find(self, terms: pa.Array, cuts: np.ndarray, positions: np.ndarray, ends: np.ndarray, slop: int) -> np.ndarray:
        """Rows of document, item, first and last position of each match in a segment."""
        size = len(positions) + 1
        postings = np.repeat(np.arange(len(terms)), np.diff(cuts)) * size + positions
        number = pc.fill_null(pc.index_in(self.words.cast(terms.type), value_set=terms), -1).to_numpy().astype(np.int64)
        lengths = np.append(np.diff(cuts), 0)[number]
        filled = self.windows >= 0
        rarity = np.where(filled, lengths[self.windows], size)
        alive = np.flatnonzero((rarity > 0).all(axis=1))
        order = np.argsort(rarity[alive], axis=1, kind="stable")
        lists = number[np.take_along_axis(self.windows[alive], order, 1)]
        in_use = np.take_along_axis(filled[alive], order, 1)
        load = np.cumsum(np.diff(cuts)[lists[:, 0]]) if len(alive) else np.zeros(0, np.int64)
        found = [np.zeros((0, 4), np.int64)]
        begin = 0
        while begin < len(alive):
            done = load[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(load, done + CANDIDATES, "right")))
            rows = np.arange(begin, stop)
            counts = np.diff(cuts)[lists[rows, 0]]
            row = np.repeat(rows, counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            anchor = positions[cuts[lists[row, 0]] + nth].astype(np.int64)
            document = np.searchsorted(ends, anchor, "right")
            first, last = anchor.copy(), anchor.copy()
            for step in range(1, self.windows.shape[1]):
                place = anchor + order[row, step] - order[row, 0]
                low = np.maximum(place - slop, np.append(0, ends)[document])
                high = np.minimum(place + slop, ends[document] - 1)
                at = np.searchsorted(postings, lists[row, step] * size + low)
                met = postings[np.minimum(at, len(postings) - 1)] - lists[row, step] * size
                used = in_use[row, step]
                good = ~used | ((low <= met) & (met <= high) & (low <= high))
                met = np.where(used, met, anchor)
                first, last = np.minimum(first, met)[good], np.maximum(last, met)[good]
                row, anchor, document = row[good], anchor[good], document[good]
            found.append(np.column_stack([document, self.items[alive[row]], first, last]))
            begin = stop
        return np.concatenate(found)


def merged(found: np.ndarray) -> np.ndarray:
    """Joins matches of the same document and item that touch or overlap."""
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    if not len(found):
        return found
    group = np.cumsum(np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1)))
    reach = found[:, 3].max() + 2
    upto = np.maximum.accumulate(found[:, 3] + group * reach) - group * reach
    new = np.append(True, (group[1:] != group[:-1]) | (found[1:, 2] > upto[:-1] + 1))
    begins = np.flatnonzero(new)
    return np.column_stack([found[begins, :3], upto[np.append(begins[1:], len(found)) - 1]])


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """Every indexed document with the places where windows of the items occur.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.  With
    ``slop`` 0 a match is the exact phrase.  Otherwise it is a proximity match: around the window's
    rarest word, each other word lies within ``slop`` words of its place, in the same document.

    Returns ``segment``, ``number`` (the document's place in it), ``key``, ``n_words`` and ``matches``: an
    array of (item, start, end) in word positions of the document, end excluded.  Overlapping
    matches of one item are joined.  Item ids are given as strings and may be null; items without a word match
    nothing.  Items go to the tasks in blocks of bounded size, each against the whole index.  The search runs at once,
    and its matches are saved.
    """
    key_type = index.schema["keys"].dataType.elementType.simpleString()
    schema = f"segment string, number int, key {key_type}, n_words long, matches array<struct<item:string,start:int,end:int>>"
    queries = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(F.length("text") > 0)
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    block_of = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    parts = [index.mapInArrow(_searcher(queries.where(block_of == b).toArrow(), window, slop), schema) for b in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    with query_settings(index.sparkSession, FEW_ROWS_READ):
        found = saved(found, "phrase-matches")
    return found.groupBy("segment", "number").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )


def _searcher(block: pa.Table, window: int, slop: int):
    names = pa.array(block["item"].to_pylist(), pa.string())
    phrases = Phrases.of(pa.array(block["text"].to_pylist(), pa.string()), window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment, keys, ends, terms, cuts, positions = (
                    column[i] if name == "segment" else column[i].values for name, column in zip(batch.schema.names, batch.columns, strict=True)
                )
                ends, cuts, positions = (x.to_numpy().astype(np.int64) for x in (ends, cuts, positions))
                begins = np.append(0, ends)[:-1]
                found = merged(phrases.find(terms, cuts, positions, ends, slop))
                shift = begins[found[:, 0]]
                matches = pa.StructArray.from_arrays(
                    [names.take(pa.array(found[:, 1])), pa.array((found[:, 2] - shift).astype(np.int32)), pa.array((found[:, 3] + 1 - shift).astype(np.int32))],
                    names=["item", "start", "end"],
                )
                offsets = np.searchsorted(found[:, 0], np.arange(len(keys) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([segment.as_py()] * len(keys), pa.string()),
                    "number": np.arange(len(keys), dtype=np.int32),
                    "key": keys,
                    "n_words": ends - begins,
                    "matches": pa.ListArray.from_arrays(offsets, matches),
                })

    return run


def hit_words(matches):
    """The number of words that lie in any of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].cast("long").alias("start"), m["end"].cast("long").alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        spans,
        zero,
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], seen["upto"]))).alias("n"),
            F.greatest(seen["upto"], s["end"]).alias("upto"),
        ),
        lambda seen: seen["n"],
    )
