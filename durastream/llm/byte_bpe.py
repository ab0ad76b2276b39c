"""Byte-level BPE: exact token ids of whole texts, and texts from ids.

A split pattern cuts a text into matches, and the pairs of tokens of each match merge, lowest rank first.  A segment
tree over the byte positions holds the rank of the pair that starts at each position; its root names the leftmost pair
of least rank.  A merge changes at most three leaves, so a match of n bytes takes about n log n steps, however long.
Most matches are short words: their trees are the rows of one array, and each step merges one pair in every row.
"""

from __future__ import annotations

import base64
import functools
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, functions as F

from durastream.llm import texts as tx
from durastream.llm.token_counts import pieces

#: Words, numbers, other marks and white space; contractions stay apart, and a space goes with what follows it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A worker remembers the ids of about so many bytes of pieces (some 50 MB in all), then starts anew.
REMEMBERED_BYTES = 1 << 21
#: Longer pieces are not remembered.
LONG_PIECE = 1 << 10
SLICE_BYTES = 1 << 21
SLICE_IDS = 1 << 19
#: Matches of up to so many bytes are merged together, in arrays of about ``TREE_NODES`` nodes.
SHORT_MATCH = 64
TREE_NODES = 1 << 20
NONE = 1 << 62


def read_ranks(content: str) -> dict[bytes, int]:
    """Tokens and ranks from the lines of a ``.tiktoken`` file: a token in base64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


class PairRanks:
    """The leftmost pair of least rank among the tokens of a match.

    A leaf is ``rank * width + position``, so the least leaf is the leftmost of the least rank.
    """

    def __init__(self, ranks: list[int | None]):
        self.width = 1 << max(len(ranks) - 1, 0).bit_length()
        self.nodes = nodes = [NONE] * (2 * self.width)
        for place, rank in enumerate(ranks):
            if rank is not None:
                nodes[self.width + place] = rank * self.width + place
        for node in range(self.width - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def put(self, place: int, rank: int | None) -> None:
        nodes, node = self.nodes, self.width + place
        nodes[node] = least = NONE if rank is None else rank * self.width + place
        while node > 1:
            other = nodes[node ^ 1]
            node >>= 1
            if other < least:
                least = other
            if nodes[node] == least:
                return
            nodes[node] = least

    def best(self) -> int | None:
        return None if self.nodes[1] == NONE else self.nodes[1] % self.width


def match_ids(match: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one match of the split pattern."""
    size, rank_of = len(match), ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size))
    tree = PairRanks([rank_of(match[i : i + 2]) for i in range(size - 1)])
    while (left := tree.best()) is not None:
        right = after[left]
        end = after[right]
        after[left] = end
        if right < size - 1:
            tree.put(right, None)
        if end < size:
            before[end] = left
            tree.put(left, rank_of(match[left : after[end]]))
        else:
            tree.put(left, None)
        if left:
            tree.put(before[left], rank_of(match[before[left] : end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[match[start : after[start]]])
        start = after[start]
    return ids


class Pairs:
    """The rank of every two tokens that make up a third."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = max(ranks.values()) + 1
        splits = ((ranks.get(t[:k]), ranks.get(t[k:]), rank) for t, rank in ranks.items() for k in range(1, len(t)))
        pairs = np.array([(a * self.tokens + b, rank) for a, b, rank in splits if a is not None and b is not None] or [(-1, 0)], np.int64)
        self.codes, self.ranks = pairs[np.argsort(pairs[:, 0])].T.copy()

    def leaves(self, first: np.ndarray, second: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Leaves for pairs of tokens that begin at these places."""
        codes = first * self.tokens + second
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at] * width + places, NONE)


def short_match_ids(matches: list[bytes], width: int, byte_ids: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each match has, and all ids.  No match is longer than ``width``, a power of two."""
    sizes = np.fromiter(map(len, matches), np.int64, len(matches))
    live = np.arange(width) < sizes[:, None]
    ids = np.zeros((len(matches), width + 1), np.int64)
    ids[:, :-1][live] = byte_ids[np.frombuffer(b"".join(matches), np.uint8)]
    after, before = np.tile(np.arange(1, width + 2), (len(matches), 1)), np.tile(np.arange(-1, width), (len(matches), 1))
    nodes = np.full((len(matches), 2 * width), NONE)
    row, place = np.nonzero(live[:, 1:])
    nodes[row, width + place] = pairs.leaves(ids[row, place], ids[row, place + 1], place, width)
    for level in (1 << k for k in range(width.bit_length() - 2, -1, -1)):
        nodes[:, level : 2 * level] = nodes[:, 2 * level : 4 * level].reshape(len(matches), level, 2).min(2)
    while len(row := np.flatnonzero(nodes[:, 1] < NONE)):
        rank, left = np.divmod(nodes[row, 1], width)
        right = after[row, left]
        end = after[row, right]
        ids[row, left], live[row, right], after[row, left], before[row, end] = rank, False, end, left
        # The merged token pairs anew with the one after it and the one before it.
        prior = np.maximum(before[row, left], 0)
        nodes[row, width + right] = NONE
        nodes[row, width + left] = np.where(end < sizes[row], pairs.leaves(rank, ids[row, end], left, width), NONE)
        some = left > 0
        nodes[row[some], width + prior[some]] = pairs.leaves(ids[row, prior], rank, prior, width)[some]
        changed = np.stack([right, left, prior]) + width
        while changed[0, 0] > 1:
            changed >>= 1
            nodes[row, changed] = np.minimum(nodes[row, 2 * changed], nodes[row, 2 * changed + 1])
    return live.sum(1), ids[:, :-1][live]


class Encoder:
    """Encodes pieces of text and remembers short ones.  The ids of a piece are kept as 32-bit numbers in a byte string."""

    def __init__(self, content: str, pattern: str):
        self.ranks, self.pattern = read_ranks(content), regex.compile(pattern)
        self.pairs = Pairs(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def matches(self, wanted: set[str]) -> dict[str, bytes]:
        """The ids of each match of the split pattern."""
        found, short = {}, {}
        for match in wanted:
            data = match.encode()
            if data in self.ranks:
                found[match] = np.int32(self.ranks[data]).tobytes()
            elif len(data) > SHORT_MATCH:
                found[match] = np.array(match_ids(data, self.ranks), np.int32).tobytes()
            else:
                short.setdefault(1 << (len(data) - 1).bit_length(), []).append((match, data))
        for width, rows in short.items():
            step = TREE_NODES // (2 * width)
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                counts, ids = short_match_ids([data for _, data in part], width, self.byte_ids, self.pairs)
                ends, ids = np.cumsum(4 * counts).tolist(), ids.astype(np.int32).tobytes()
                found.update((match, ids[start:end]) for (match, _), start, end in zip(part, [0, *ends], ends))
        return found

    def ids(self, wanted: list[str]) -> list[bytes]:
        """The ids of each of some distinct pieces."""
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        split = {piece: tuple(self.pattern.findall(piece)) for piece in wanted if piece not in self.known}
        matches = self.matches(set(chain.from_iterable(split.values())))
        new = {piece: b"".join(map(matches.__getitem__, parts)) for piece, parts in split.items()}
        found = [new[piece] if piece in new else self.known[piece] for piece in wanted]
        short = {piece: ids for piece, ids in new.items() if len(piece) < LONG_PIECE}
        self.known |= short
        self.known_bytes += sum(map(len, short))
        return found


@functools.lru_cache(maxsize=2)
def _encoder(content: str, pattern: str) -> Encoder:
    return Encoder(content, pattern)


@functools.lru_cache(maxsize=2)
def _token_bytes(content: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of their ids, and where each id's bytes start."""
    by_id = {rank: token for token, rank in read_ranks(content).items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def taken(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` for each start and size, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


def _ids(array: pa.Array, ranks: str, pattern: str) -> pa.Array:
    parts = []
    for part in tx.slices(array, SLICE_BYTES):
        texts = tx.Texts(part)
        per_text, found = pieces(texts)
        coded = found.dictionary_encode()
        encoder = _encoder(ranks, pattern)
        each = encoder.ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.int32)
        which = coded.indices.to_numpy()
        ids = taken(flat, (np.cumsum(sizes) - sizes)[which], sizes[which])
        cuts = np.concatenate([[0], np.cumsum(sizes[which])])[np.concatenate([[0], np.cumsum(per_text)])]
        parts.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _bytes(array: pa.Array, ranks: str) -> pa.Array:
    (data, starts), parts, at = _token_bytes(ranks), [], 0
    ends = np.cumsum(pc.fill_null(pc.list_value_length(array), 0).to_numpy(), dtype=np.int64)
    while at < len(array):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + SLICE_IDS, "right")))
        values, sizes = array.slice(at, stop - at).flatten().to_numpy(), np.diff(starts)
        lengths = np.concatenate([[0], np.cumsum(sizes[values])])[np.append(0, ends[at:stop] - done)]
        content = taken(data, starts[values], sizes[values])
        parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - at, [None, pa.py_buffer(lengths), pa.py_buffer(content)]).cast(pa.binary()))
        at = stop
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def token_ids(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of each text; a null or empty text has none.

    ``ranks`` is the content of a ``.tiktoken`` file that has all 256 bytes.  Special tokens are neither added nor
    looked for.  A text is first cut at spaces that start a match anyway, so that each distinct word is encoded once.
    """
    return F.arrow_udf(lambda array: _ids(array, ranks, pattern), "array<int>", F.ArrowUDFType.SCALAR).asNondeterministic()(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null ids give no bytes.  Ids cut off inside a character give a part of it."""
    return F.arrow_udf(lambda array: _bytes(array, ranks), "binary", F.ArrowUDFType.SCALAR)(ids)


def round_trip(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` as ``token_ids`` gives them, and ``decoded``, the bytes that these ids stand for.

    One Python worker does both, where a column of each takes two workers for every task, with the memory of two.
    """

    def both(array: pa.Array) -> pa.Array:
        ids = _ids(array, ranks, pattern)
        return pa.StructArray.from_arrays([ids, _bytes(ids, ranks)], ["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded binary", F.ArrowUDFType.SCALAR).asNondeterministic()(text)
