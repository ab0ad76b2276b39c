"""Byte-pair encoding by dynamic programming over the prefixes of a word.

For every prefix of a word exactly one token can come last in its encoding: the one that fits the last token of the
prefix before it.  Two tokens fit if encoding their joined text gives back the same two.  A suffix
automaton over the vocabulary lists the tokens that end at each position; the first that fits is
stored, and the stored tokens, followed back from the end of the word, are its encoding.
"""

from __future__ import annotations

import functools
import hashlib
import json
import struct
import unicodedata
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from durastream.llm import texts as tx
from durastream.llm.token_counts import pieces

WORD_END = "</w>"
#: Words whose codes a worker remembers.  When it is full, the memory starts anew.
REMEMBERED_WORDS = 200_000
#: Texts are encoded together up to this size, so that what they have in common is encoded once.
SLICE_BYTES = 1 << 20


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder(dict):
    """Words and their ids, as little-endian 32-bit integers.

    Unknown words are encoded when they are first asked for.  A symbol is a byte of the word; the last one carries the
    end-of-word mark and so is a symbol of its own.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        byte_of = {c: b for b, c in byte_characters().items()}
        self.strings, self.symbols = {}, {}
        self.automaton = ahocorasick.Automaton()
        for string, token in vocabulary.items():
            body = string.removesuffix(WORD_END) or string
            if any(c not in byte_of for c in body):
                continue
            codes = [byte_of[c] for c in body]
            if body != string:
                codes[-1] += 256
            self.strings[token] = string
            self.symbols[token] = symbols = "".join(map(chr, codes))
            self.automaton.add_word(symbols, (len(symbols), token))
        self.automaton.make_automaton()
        self.single = {s: t for t, s in self.symbols.items() if len(s) == 1}
        self.joined = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.pairs = [(vocabulary[a], vocabulary[b]) for a, b in merges]
        self.lengths = {token: len(symbols) for token, symbols in self.symbols.items()}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.at_edges: dict[int, tuple | None] = {}

    def merge(self, symbols: str) -> tuple[list[int], int]:
        """Plain byte-pair merging of a short string, lowest rank first and from the left; and the last pair's rank."""
        tokens, last = [self.single[s] for s in symbols], -1
        while len(tokens) > 1:
            rank, at = min((self.joined.get(pair, (len(self.joined), 0))[0], i) for i, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == len(self.joined):
                break
            last = rank
            tokens[at : at + 2] = [self.joined[tokens[at], tokens[at + 1]][1]]
        return tokens, last

    def whole(self, token: int) -> bool:
        """Whether encoding a token's text gives back the token."""
        return self.edges(token) is not None

    def edges(self, token: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]] | None:
        """What stands at a token's left and right edge while it is merged: each part with the rank that ends it."""
        if token not in self.at_edges:
            tokens, rank = self.merge(self.symbols[token])
            if tokens != [token]:
                self.at_edges[token] = None
            else:
                lefts, rights = [(token, len(self.joined))], [(token, len(self.joined))]
                if rank >= 0:
                    left, right = self.pairs[rank]
                    lefts += [(part, min(end, rank)) for part, end in self.edges(left)[0]]
                    rights += [(part, min(end, rank)) for part, end in self.edges(right)[1]]
                self.at_edges[token] = lefts, rights
        return self.at_edges[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether encoding the joined text of two tokens gives back the same two.

        It does unless a part at the right edge of the first and one at the left edge of the second would
        merge while both still stand.  Of equal ranks the left one merges first.
        """
        if not self.whole(token):
            return False
        for right, right_ends in self.edges(before)[1]:
            for left, left_ends in self.edges(token)[0]:
                joined = self.joined.get((right, left))
                if joined and joined[0] < right_ends and joined[0] <= left_ends:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        data = word.encode()
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        last: list[int | None] = [None] * (len(symbols) + 1)
        fitting = self.fitting
        for end, (length, token) in self.automaton.iter(symbols):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None:
                    fits = fitting.get((before, token))
                    if fits is None:
                        fits = fitting[before, token] = self.fits(before, token)
                    if fits:
                        last[end + 1] = token
                elif length == end + 1 and self.whole(token):
                    last[end + 1] = token
        tokens, end = [], len(symbols)
        while end:
            tokens.append(last[end])
            end -= self.lengths[last[end]]
        return tokens[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.fitting.clear()
        code = self[word] = struct.pack(f"<{len(tokens := self.encode(word))}I", *tokens)
        return code


class WordTokenizer:
    """Encodes and decodes texts as a tokenizer file says: lower-cased words with end-of-word marks."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
            raise ValueError("this tokenizer file splits or decodes texts in another way")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.codes = WordEncoder(model["vocab"], merges)
        strings = {token: string for string, token in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        #: The string of each token by its id, with the space that separates it from the next.
        self.strings = pa.array([strings[token] + " " if token in strings else None for token in range(max(strings) + 1)], pa.large_string())

    def encode(self, text: str) -> bytes:
        """The ids of the words and special strings of a text."""
        if "<" in text:
            return b"".join([self.special.get(part) or self._words(part) for part in self.special_strings.split(text)])
        return self._words(text)

    def _words(self, text: str) -> bytes:
        if not text.isascii():
            # each character is lowered for itself: a final sigma gets no form of its own
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join([self.codes[word] for word in self.words.findall(text.lower())])


def _cut(values: pa.Array, ends: np.ndarray) -> list[memoryview]:
    """The bytes of consecutive values, joined up to each end."""
    _, offsets, data = values.buffers()
    cuts = np.frombuffer(offsets, np.int64)[ends] if len(values) else np.zeros_like(ends)
    whole = memoryview(data or b"").cast("B")
    return [whole[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _encoding(definition: str, ids: bool) -> tuple[Callable[[pa.Array], dict[str, object]], dict[str, str]]:
    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} | ({"ids": "array<int>"} if ids else {})

    def encode(part: pa.Array) -> dict[str, object]:
        tokenizer = _tokenizer(definition)
        per_text, found = pieces(tx.Texts(part))
        coded = found.dictionary_encode()
        codes = pa.array(map(tokenizer.encode, coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        texts = _cut(codes, np.append(0, np.cumsum(per_text)))
        every = np.frombuffer(b"".join(texts), np.int32)
        tokens = tokenizer.strings.take(pa.array(every))
        lengths = [len(text) // 4 for text in texts]
        ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
        found = {
            "n_tokens": lengths,
            "ids_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
            "decoded_sha256": [hashlib.sha256(text[:-1]).hexdigest() for text in _cut(tokens, ends)],
        }
        return found | ({"ids": pa.ListArray.from_arrays(ends.astype(np.int32), every)} if ids else {})

    return encode, fields


def encoded(text: Column, definition: str, ids: bool = False) -> Column:
    """``n_tokens``, digests of the ids and of the decoded text, and the ``ids`` themselves if asked.

    ``definition`` is the content of the tokenizer's .json file.  The ids are hashed as little-endian unsigned 32-bit integers,
    the decoded text in UTF-8.  A null text is empty and has no tokens.
    """
    return tx.text_column(text, *_encoding(definition, ids), SLICE_BYTES)


def encoded_rows(rows: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``rows`` with the fields of :func:`encoded`, ids included, in place of their texts: for whole tables."""
    return tx.text_rows(rows, text, *_encoding(definition, True), SLICE_BYTES)
