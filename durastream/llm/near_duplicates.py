"""Near-duplicate documents by weighted shingles.

A text is the weighted set of its five-word shingles.  A shingle weighs as much as it occurs in the text, times
the mean inverse document frequency of its words.  Improved consistent weighted sampling draws a signature from
the set: two texts share a sample about as often as their weighted Jaccard similarity.  Texts
that share all samples of a band meet in a bucket.  There their whole signatures are compared, and
where these come close, the exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from durastream.llm import texts as tx
from durastream.llm.components import components
from durastream.llm.frames import saved
from durastream.llm.hashed_text import WordTable, mixed

#: Words in less than this share of the documents weigh alike, so the table of the others has a bounded size:
#: at most the mean number of distinct words of a document, divided by this share.
COMMON_SHARE = 0.001
#: A shingle's hash picks one of so many rows of random numbers, which are worked out once.
DRAWS = 2**18
#: The weight of a shingle that occurs once is 1 and so many parts of this many, so that its samples are looked up.
STEPS = 16
#: Samples of a band: a byte each of a long.
ROWS = 8
#: A bucket's texts are dealt to blocks of about this many texts and bytes at most, and a task compares two blocks at a time.
BLOCK = 1000
BLOCK_BYTES = 2**24
#: Pairs of signatures compared at once.
PAIRS_AT_ONCE = 2**15


@dataclass(frozen=True)
class Method:
    words: int = 5
    similarity: float = 0.8
    #: With 32 bands of ``ROWS`` samples, texts of similarity 0.8 meet with a chance of 99.7 %, of 0.9 always, of 0.3 hardly ever.
    bands: int = 32

    @property
    def spread(self) -> float:
        """The standard deviation of the share of equal samples between texts that are just similar enough."""
        return (self.similarity * (1 - self.similarity) / (self.bands * ROWS)) ** 0.5


@dataclass
class WordWeights:
    """Weights from 1, for a word in every document, to 2, for all words below ``COMMON_SHARE``."""

    hashes: np.ndarray
    weights: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), 2.0)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.weights[at], 2.0)


def word_weights(documents: DataFrame, text: str) -> WordWeights:
    """Inverse document frequencies over all documents."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(0), 4 * tx.SLICE_BYTES):
                words = WordTable.of(tx.Texts(part))
                _, once = words.once()
                yield pa.RecordBatch.from_pydict({"word": words.hashes.astype(np.int64), "documents": np.bincount(once, minlength=len(words.hashes))})

    total = max(documents.count(), 1)
    counts = documents.select(text).mapInArrow(frequencies, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    common = counts.where(F.col("documents") >= COMMON_SHARE * total).toArrow()
    hashes = common["word"].to_numpy().astype(np.uint64)
    order = np.argsort(hashes)
    weights = 1 + np.log(total / common["documents"].to_numpy()) / -np.log(COMMON_SHARE)
    return WordWeights(hashes[order], weights[order])


@cache
def _draws(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random numbers of consistent weighted sampling: scale, logarithmic rank at level 0 and shift of each sample, for ``DRAWS`` overlapping rows."""
    uniform = lambda seed: ((mixed(np.arange(DRAWS + samples - 1, dtype=np.uint64), seed) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
    scale, shift = -np.log(uniform(12) * uniform(13)), uniform(16)
    rank = np.log(-np.log(uniform(14) * uniform(15))) + scale * (shift - 1)
    return scale.astype(np.float32), rank.astype(np.float32), shift.astype(np.float32)


def _ranks(weights: np.ndarray, scale: np.ndarray, rank: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The logarithmic ranks of shingles at the level of their weights."""
    return rank - np.floor(np.log(weights).astype(np.float32) / scale + shift) * scale


@cache
def _ranks_of_steps(samples: int) -> np.ndarray:
    """The ranks by every row of random numbers for each weight of a shingle that occurs once, one weight after the other."""
    return np.concatenate([_ranks(np.float64(1 + step / STEPS), *_draws(samples)) for step in range(STEPS + 1)])


@dataclass
class Shingles:
    """The distinct shingles of some texts, by text: hashes and weights."""

    text: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, part: pa.Array, size: int, common: WordWeights) -> "Shingles":
        """A text of fewer words than ``size`` is one shingle; a text without words has none."""
        texts = tx.Texts(part)
        table = WordTable.of(texts)
        words, ids, hashes = table.runs, table.ids, table.hashes
        word_weight = common.of(hashes)[ids]
        hashes = np.append(hashes[ids], np.zeros(size, np.uint64))
        ends = words.first[1:][words.text]
        starts = np.flatnonzero((np.arange(len(words)) + size <= ends) | ((words.counts < size)[words.text] & (np.arange(len(words)) == words.first[:-1][words.text])))
        stops = np.minimum(starts + size, ends[starts])
        whole = np.zeros(len(starts), np.uint64)
        for place in range(size):
            whole = mixed(whole + np.where(starts + place < stops, hashes[starts + place], 0).astype(np.uint64), place + 1)
        weight = np.rint(texts.between(word_weight, starts, stops) / np.maximum(stops - starts, 1) * STEPS) / STEPS
        text = words.text[starts]
        order = np.lexsort((whole, text))
        text, whole, weight = text[order], whole[order], weight[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))[: len(text)])
        counts = np.diff(np.append(new, len(text)))
        return cls(text[new], whole[new], weight[new] * counts)

    def signature(self, texts: int, samples: int) -> np.ndarray:
        """``samples`` consistent weighted samples of each text, every one drawn from all its shingles; 0 for a text without any.

        The sampled shingle is the one of the lowest rank.  The rank stands for it: it depends on nothing but the shingle and the level of its weight,
        and its last eight bits are mixed with the shingle's name, so that long texts, which between them use every row of random numbers, agree only on what they share.
        """
        ranks = np.lib.stride_tricks.sliding_window_view(_ranks_of_steps(samples), samples)
        names = (mixed(self.hashes, 17) >> np.uint64(56)).astype(np.uint32)[:, None]
        row = (mixed(self.hashes, 11) % np.uint64(DRAWS)).astype(np.int64)
        step_of = np.rint((self.weights - 1) * STEPS).astype(np.int64)
        heavy = step_of > STEPS
        place = row + np.where(heavy, 0, step_of) * (DRAWS + samples - 1)
        lowest = np.full((texts, samples), np.inf, np.float32)
        step = max(1, 2**16 // samples)
        for start in range(0, len(self.text), step):
            here = slice(start, start + step)
            rank = ranks[place[here]]
            more = np.flatnonzero(heavy[here])
            if len(more):
                windows = (np.lib.stride_tricks.sliding_window_view(x, samples)[row[here][more]] for x in _draws(samples))
                rank[more] = _ranks(self.weights[here][more][:, None], *windows)
            bits = rank.view(np.uint32)
            bits ^= names[here]
            text = self.text[here]
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            lowest[text[first]] = np.minimum(lowest[text[first]], np.minimum.reduceat(rank, first, axis=0))
        return np.where(np.isinf(lowest), 0, lowest.view(np.uint32)).astype(np.uint64)


def similarities(a: pa.Array, b: pa.Array, size: int, common: WordWeights) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts; 1 for two texts without words."""
    left, right = (Shingles.of(part, size, common) for part in (a, b))
    sums = [np.bincount(s.text, s.weights, len(a)) for s in (left, right)]
    text, hashes, weights = (np.concatenate(x) for x in ((left.text, right.text), (left.hashes, right.hashes), (left.weights, right.weights)))
    order = np.lexsort((hashes, text))
    text, hashes, weights = text[order], hashes[order], weights[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(text[both], np.minimum(weights[both], weights[both + 1]), len(a))
    union = sums[0] + sums[1] - shared
    return np.where(union > 0, shared / np.where(union > 0, union, 1), 1.0)


def _signed(texts: DataFrame, method: Method, common: WordWeights) -> DataFrame:
    """``node``, ``size`` in bytes and ``bands`` of every distinct text: one long for each band, made of a byte for each of its samples."""

    def bands(part: pa.Array) -> dict[str, object]:
        signature = Shingles.of(part, method.words, common).signature(len(part), method.bands * ROWS)
        samples = (mixed(signature, 21) >> np.uint64(56)).astype(np.uint8)
        ends = np.arange(len(part) + 1, dtype=np.int32) * method.bands
        return {"bands": pa.ListArray.from_arrays(ends, pa.array(samples.reshape(-1, ROWS).view(np.int64).ravel()))}

    signed = texts.select("node", F.octet_length("text").alias("size"), tx.text_column(F.col("text"), bands, {"bands": "array<long>"}).alias("signed"))
    return signed.groupBy("node").agg(F.first("size").alias("size"), F.first("signed.bands").alias("bands"))


def _later_partners(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers to compare, some at a time, from rows sorted by ``bucket``, ``low``, ``high`` and ``own``.

    Rows of one block meet all later ones; rows of two blocks meet those of the other.
    """
    bucket, low, high, own = (rows[name].to_numpy() for name in ("bucket", "low", "high", "own"))
    number = np.arange(len(bucket))
    first = np.append(True, (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(bucket)]
    group = np.cumsum(first) - 1
    ends = np.append(np.flatnonzero(first), len(bucket))[1:][group]
    others = ends - np.bincount(group, own == high)[group].astype(np.int64)
    start = np.where(low == high, number + 1, np.where(own == low, others, ends))
    done = np.append(0, np.cumsum(ends - start))
    at = 0
    while at < len(bucket):
        stop = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(number[at:stop], (ends - start)[at:stop])
        yield left, start[left] + np.arange(len(left)) - (done[left] - done[at])
        at = stop


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, in tables that never cut the rows of one bucket and pair of blocks."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        same = np.ones(len(table), bool)
        for name in ("bucket", "low", "high"):
            column = table[name].to_numpy()
            same &= column == column[-1] if len(column) else True
        cut = len(table) - int(same.sum())
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest.combine_chunks()


CELL = ("bucket", "low", "high")


def _dealt(members: DataFrame, signed: DataFrame, every: bool) -> DataFrame:
    """The texts of each bucket with their signatures, in cells of two blocks, or of one block each unless ``every`` pair is to meet."""
    own = members.withColumn("own", F.pmod(F.xxhash64("node", F.lit("block")), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)) if every else F.col("own")
    cells = own.withColumn("other", other).join(signed, "node")
    return cells.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "band", "component", "bands")


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition(*CELL).sortWithinPartitions(*CELL, "own")


def _close(rows: pa.Table, method: Method, every: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of pairs of a cell, of different components, whose signatures are close, and their number of equal samples.

    With ``every``, a pair counts only in the first bucket that both share.
    """
    least = (method.similarity - 3.2 * method.spread) * method.bands * ROWS
    band, component = rows["band"].to_numpy(), rows["component"].to_numpy()
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, method.bands)
    samples = bands.view(np.uint8)
    for left, right in _later_partners(rows):
        apart = component[left] != component[right]
        left, right = left[apart], right[apart]
        if every:
            new = (bands[left] == bands[right]).argmax(axis=1) == band[left]
            left, right = left[new], right[new]
        equal = np.count_nonzero(samples[left] == samples[right], axis=1)
        near = equal >= least
        yield left[near], right[near], equal[near]


def _closest_pairs(members: DataFrame, signed: DataFrame, method: Method) -> DataFrame:
    """Each text with the closest other of its blocks (``a`` < ``b``), in time that grows with the number of texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            node = rows["node"].to_numpy()
            closest = [np.zeros(0, np.int64)] * 3
            for left, right, equal in _close(rows, method, every=False):
                a, b = node[left], node[right]
                a, b, equal = (np.concatenate(x) for x in zip(closest, (a, b, equal), (b, a, equal), strict=True))
                order = np.lexsort((b, -equal, a))
                order = order[np.append(True, np.diff(a[order]) != 0)[: len(a)]]
                closest = [a[order], b[order], equal[order]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in closest], names=["a", "b", "equal"])

    found = _by_cell(_dealt(members, signed, every=False)).mapInArrow(compare, "a long, b long, equal long")
    found = found.groupBy("a").agg(F.max(F.struct("equal", "b"))["b"].alias("b"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


class ShingleSets:
    """The shingles of many texts, to compare one text with several others at a time."""

    def __init__(self, texts: pa.Array, size: int, common: WordWeights):
        parts = [(len(part), Shingles.of(part, size, common)) for part in tx.slices(texts)]
        self.counts = np.concatenate([np.bincount(part.text, minlength=n) for n, part in parts])
        self.sums = np.concatenate([np.bincount(part.text, part.weights, n) for n, part in parts])
        self.weights = np.concatenate([part.weights for _, part in parts])
        self.first = np.cumsum(self.counts) - self.counts
        names, self.ids = np.unique(np.concatenate([part.hashes for _, part in parts]), return_inverse=True)
        self.one = np.zeros(len(names))

    def similarities(self, text: int, others: np.ndarray) -> np.ndarray:
        """The weighted Jaccard similarity of a text with each of ``others``; 1 for two texts without words."""
        own = slice(self.first[text], self.first[text] + self.counts[text])
        self.one[self.ids[own]] = self.weights[own]
        counts = self.counts[others]
        which = np.repeat(np.arange(len(others)), counts)
        at = np.arange(len(which)) + (self.first[others] - (np.cumsum(counts) - counts))[which]
        shared = np.bincount(which, np.minimum(self.weights[at], self.one[self.ids[at]]), len(others))
        self.one[self.ids[own]] = 0
        union = self.sums[text] + self.sums[others] - shared
        return np.where(union > 0, shared / np.where(union > 0, union, 1), 1.0)


def joining_pairs(group: np.ndarray, sets: ShingleSets, pairs: Iterator[tuple[np.ndarray, np.ndarray]], similarity: float) -> Iterator[tuple[int, int]]:
    """Of some pairs, sorted by their first text, similar ones that join all groups which any similar pair joins.

    Texts that are in one group by then are not compared, so there are fewer such pairs than texts.
    """
    group = group.copy()
    for left, right in pairs:
        first = np.flatnonzero(np.append(True, left[1:] != left[:-1])[: len(left)])
        for text, others in zip(left[first], np.split(right, first[1:]), strict=True) if len(left) else ():
            for some in np.array_split(others, len(others) // 64 + 1):
                some = some[group[some] != group[text]]
                some = some[sets.similarities(text, some) >= similarity]
                joined, new = np.unique(group[some], return_index=True)
                yield from ((text, other) for other in some[new])
                if len(joined):
                    group[np.isin(group, joined)] = group[text]


def _remaining_links(members: DataFrame, signed: DataFrame, texts: DataFrame, method: Method, common: WordWeights) -> DataFrame:
    """Similar pairs (``a``, ``b``) that join all components which any similar pair of a bucket joins.

    A text goes once to each cell where its signature is close to another's, not once for each such pair.
    """

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            found = np.zeros(len(rows), bool)
            for left, right, _ in _close(rows, method, every=True):
                found[left] = found[right] = True
            yield from rows.filter(pa.array(found)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            node = rows["node"].to_numpy()
            sets = ShingleSets(rows["text"].combine_chunks(), method.words, common)
            pairs = ((left, right) for left, right, _ in _close(rows, method, every=True))
            links = np.array(list(joining_pairs(rows["component"].to_numpy(), sets, pairs, method.similarity)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    cells = _dealt(members, signed, every=True)
    close = _by_cell(cells).mapInArrow(with_partner, cells.schema)
    return _by_cell(close.join(texts, "node")).mapInArrow(compare, "a long, b long")


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``text``, once for each of some nodes.

    The copies of a text are dealt to several tasks, and each hands on one.
    """
    parts = 32
    wanted = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = texts.select("node", "text", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"))
    return dealt.join(wanted.hint("merge"), ["node", "part"], "left_semi").groupBy("node").agg(F.first("text").alias("text"))


def _verified(pairs: DataFrame, texts: DataFrame, method: Method, common: WordWeights) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in tx.slices(batch.column(2)):
                rows = batch.slice(done, len(part))
                done += len(part)
                near = similarities(rows.column(2), rows.column(3), method.words, common) >= method.similarity
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], names=["a", "b"]).filter(pa.array(near))

    left, right = (texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _with_component(frame: DataFrame, groups: DataFrame) -> DataFrame:
    return frame.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", method: Method = Method()) -> DataFrame:
    """Each document's ``key``, ``node`` (a hash of its text) and ``component`` (equal for near duplicates).

    Equal texts are one node.  Two passes link each text to the closest one outside its group, which joins large groups at
    a cost that grows with their size.  A last pass compares all texts of a bucket that are not in one group yet, so no
    link within a bucket is missed.  Only pairs whose signatures come within 3.2 standard deviations of the least
    similarity have their texts compared: of the pairs that are just similar enough, all but one in a thousand.

    Null and empty texts are equal.  Repeated rows stay.
    """
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.withColumn("node", F.xxhash64("text"))
    common = word_weights(texts, "text")
    signed = saved(_signed(texts, method, common), "signatures")
    buckets = signed.select("node", "size", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "band", "node", "size")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("mates"), blocks.alias("blocks")).where("mates > 1").drop("mates")
    members = saved(buckets.drop("size").join(shared.hint("merge"), "bucket"), "bucket-members")
    candidates = saved(_texts_of(members.select("node").distinct(), texts), "candidate-texts")
    signed = saved(signed.drop("size").join(candidates.select("node"), "node", "left_semi"), "candidate-signatures")

    members, links = members.withColumn("component", F.col("node")), None
    for last in (False, False, True):
        near = _remaining_links(members, signed, candidates, method, common) if last else _verified(_closest_pairs(members, signed, method), candidates, method, common)
        near = saved(near, "near-texts")
        links = near if links is None else links.unionAll(near)
        groups = saved(components(links), "groups")
        if not last:
            members = _with_component(members.drop("component"), groups)
            several = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("bucket")
            members = saved(members.join(several, "bucket", "left_semi"), "bucket-members")
    return _with_component(texts.select("key", "node"), groups).select("key", "node", "component")
