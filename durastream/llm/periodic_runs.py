"""Periodic runs of words in texts, found by recompression.

A run is a stretch of words that repeats itself: words ``period`` apart are the same, for several periods on end.

The words of many texts become one sequence of symbols, which is compressed in turns: equal neighbours become one block
with its length, then chosen pairs of neighbours become one symbol.  What stands in two places is compressed alike but
for its edges.  To see how far two places agree, it is thus enough to compare a few large symbols and, near the end,
smaller ones.  A run of some period and length holds a pair of places, that period apart, on a grid fixed beforehand.
All grid pairs of all periods are few (they shrink as 1/period); how far such a pair agrees to both sides gives the run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

from durastream.llm import texts as tx
from durastream.llm.hashed_text import mixed

#: Texts are searched together up to this size.
SLICE_BYTES = 1 << 20
#: Grid pairs are worked on in parts of about this many.
PAIRS = 1 << 20


@dataclass
class Level:
    """A sequence of symbols: where each begins in the words, with the end of the last, and each one's block of equals."""

    symbols: np.ndarray
    starts: np.ndarray
    block_starts: np.ndarray
    block_ends: np.ndarray


def numbered(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1].astype(np.int64)


class Grammar:
    """The levels of a recompressed sequence, up to one without repeated symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        starts, turn = np.arange(len(symbols) + 1), 0
        while True:
            begins = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1])) if len(symbols) else np.zeros(0, np.int64)
            ends = np.append(begins[1:], len(symbols))
            sizes = ends - begins
            self.levels.append(Level(symbols, starts, np.repeat(begins, sizes), np.repeat(ends, sizes)))
            if len(symbols) < 2 or symbols.max() + 1 == len(symbols):
                return
            blocks = numbered(symbols[begins] * (len(symbols) + 1) + sizes)
            block_starts = np.append(starts[begins], starts[-1])
            # Neighbours differ now.  A pair merges if its first symbol is on the one side and its second on the other.
            side = mixed(blocks.astype(np.uint64), turn) >> np.uint64(63) == 0
            first = np.flatnonzero(side[:-1] & ~side[1:])
            turn += 1
            codes = blocks * (len(blocks) + 1)
            codes[first] += blocks[first + 1] + 1
            stays = np.ones(len(blocks), bool)
            stays[first + 1] = False
            symbols, starts = numbered(codes[stays]), block_starts[np.append(stays, True)]

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are the same from places ``a`` and ``b`` on, or before them."""
        at = np.stack([a, b])
        for up in (*range(len(self.levels)), *range(len(self.levels) - 2, -1, -1)):
            at = self._advanced(self.levels[up], at, forward)
        return np.abs(at[0] - a)

    @staticmethod
    def _advanced(level: Level, at: np.ndarray, forward: bool) -> np.ndarray:
        """Both places moved over all symbols of a level that agree; equal blocks are passed in one step."""
        index = np.searchsorted(level.starts, at)
        going = np.flatnonzero((level.starts[index] == at).all(0))
        at, index, last = at.copy(), index[:, going], len(level.symbols)
        while len(going):
            inside = (index < last).all(0) if forward else (index > 0).all(0)
            going, index = going[inside], index[:, inside]
            here = index if forward else index - 1
            same = level.symbols[here[0]] == level.symbols[here[1]]
            going, index, here = going[same], index[:, same], here[:, same]
            if forward:
                index = index + (level.block_ends[here] - index).min(0)
            else:
                index = index - (index - level.block_starts[here]).min(0)
            at[:, going] = level.starts[index]
        return at


def grid_pairs(counts: np.ndarray, firsts: np.ndarray, least: int, times: int):
    """Pairs of places, a period apart, so that each run of a text holds one; in parts of bounded size.

    A run of period ``p`` has ``max(least, times * p)`` words or more, so it holds both places of a pair if the first
    places lie ``p`` less than that apart.
    """
    longest = int(counts.max(initial=0))
    texts, size, parts = np.argsort(-counts, kind="stable"), 0, []
    lengths = counts[texts]
    for period in range(1, longest // times + 1):
        need = max(least, times * period)
        n = int(np.searchsorted(-lengths, -need, "right"))
        if not n:
            return
        step = need - period
        each = (lengths[:n] - period - 1) // step + 1
        place = np.repeat(firsts[texts[:n]], each) + step * (np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each))
        parts.append((place, np.full(len(place), period)))
        size += len(place)
        if size >= PAIRS:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))
            size, parts = 0, []
    if parts:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def find_runs(words: np.ndarray, counts: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of each run, in this order.

    ``words`` are the word numbers of all texts in turn, ``counts`` how many each has.
    """
    # A symbol of its own before each text, so that nothing agrees across two texts.
    place = np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts) + 1
    symbols = np.arange(len(words) + len(counts)) + words.max(initial=0) + 1
    symbols[place] = words
    symbols, firsts = numbered(symbols), np.cumsum(counts) - counts + np.arange(len(counts)) + 1
    grammar, found = None, []
    for at, period in grid_pairs(counts, firsts, least, times):
        same = symbols[at] == symbols[at + period]
        at, period = at[same], period[same]
        if not len(at):
            continue
        grammar = grammar or Grammar(symbols)
        start = at - grammar.agree(at, at + period, forward=False)
        end = at + period + grammar.agree(at, at + period, forward=True)
        runs = end - start >= np.maximum(least, times * period)
        found.append(np.stack([start[runs], end[runs], period[runs]]))
    start, end, period = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    # A stretch of period p has the periods 2p, 3p and so on, too; the smallest comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, length, period = start[new], (end - start)[new], period[new]
    order = np.lexsort((period, start))
    text = np.searchsorted(firsts, start[order], "right") - 1
    return text, start[order] - firsts[text], length[order], period[order]


def periodic_runs(text: Column, least: int = 24, times: int = 3) -> Column:
    """``runs`` and the ``collapsed`` text of each text.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest ``period`` of every run of at least ``least``
    words and ``times`` periods, by start, then period.  No run can be extended.  ``collapsed`` is the text's words,
    joined by spaces, with only the first period of each run.  Words are parted by ASCII white space.  A null or empty
    text has no runs and collapses to an empty text.
    """
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
    kind = pa.struct([pa.field("runs", pa.list_(pa.struct(fields))), pa.field("collapsed", pa.string())])

    def search(part: pa.Array) -> pa.Array:
        words = tx.Texts(part).runs(tx.NOT_SPACE)
        ids, _ = words.ids()
        owner, *runs = find_runs(ids, words.counts, least, times)
        start, length, period = runs
        first = words.first[owner] + start
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, first + period, 1)
        np.add.at(covered, first + length, -1)
        kept = np.cumsum(covered)[:-1] == 0
        cuts = np.concatenate([[0], np.cumsum(kept)])[words.first].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32()), pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in runs], fields=fields))
        left = pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), words.strings().filter(pa.array(kept)))
        return pa.StructArray.from_arrays([lists, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], fields=list(kind))

    def run(array: pa.Array) -> pa.Array:
        parts = [search(part) for part in tx.slices(array, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    returned = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return F.arrow_udf(run, returned, F.ArrowUDFType.SCALAR).asNondeterministic()(text)
