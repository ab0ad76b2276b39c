"""Token counts of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from durastream.llm import texts as tx

#: Pieces are encoded together up to about this many bytes.
BATCH_BYTES = 262_144
#: Pieces whose counts a worker remembers.  When it is full, the memory starts anew.
REMEMBERED_PIECES = 1_000_000

#: Texts are counted together up to this size, so that what they have in common is encoded once.
SLICE_BYTES = 1 << 22

SPACE = tx.byte_set(" ")
ASCII_TEXT = tx.NOT_SPACE & (np.arange(256) < 128)


def pieces(texts: tx.Texts) -> tuple[np.ndarray, pa.Array]:
    """All texts cut at safe boundaries: the number of pieces of each text, and the pieces.

    Byte-level tokenizers begin a word at a space that follows or precedes other text, so no token crosses these
    cuts.  Beside a character beyond ASCII, which may be a space too, the other neighbour decides.
    """
    data = texts.data
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        before, after = data[:-2], data[2:]
        cut[1:-1] = SPACE[data[1:-1]] & (ASCII_TEXT[after] | (ASCII_TEXT[before] & (after > 127)))
    cut[texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    cuts = np.append(starts, len(data))
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
    return np.diff(np.searchsorted(starts, texts.offsets)), found


class PieceCounts(dict):
    """The number of tokens of each piece seen so far."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, batch: list[str]) -> None:
        self.update(zip(batch, map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)), strict=True))

    def of(self, wanted: list[str]) -> list[int]:
        """Counts of distinct pieces; new ones are encoded in batches of about equal size."""
        if len(self) + len(wanted) > REMEMBERED_PIECES:
            self.clear()
        batch, size = [], 0
        for piece in wanted:
            if piece not in self:
                batch.append(piece)
                size += len(piece)
                if size >= BATCH_BYTES:
                    self.learn(batch)
                    batch, size = [], 0
        self.learn(batch)
        return [self[piece] for piece in wanted]


@functools.lru_cache(maxsize=2)
def _counts(definition: str) -> PieceCounts:
    return PieceCounts(definition)


def token_counts(text: Column, definition: str) -> Column:
    """``n_bytes`` in UTF-8 and ``n_tokens`` of each text; a null text has none of either.

    ``definition`` is the content of a byte-level tokenizer's .json file.  No begin, end or padding tokens are
    added; special strings inside a text are special tokens, as the library has it by default.
    """

    def count(part: pa.Array) -> dict[str, np.ndarray]:
        texts = tx.Texts(part)
        per_text, found = pieces(texts)
        coded = found.dictionary_encode()
        tokens = np.array(_counts(definition).of(coded.dictionary.to_pylist()), np.int64)[coded.indices.to_numpy()]
        ends = np.cumsum(per_text)
        return {"n_bytes": np.diff(texts.offsets), "n_tokens": texts.between(tokens, ends - per_text, ends)}

    return tx.text_column(text, count, {"n_bytes": "long", "n_tokens": "long"}, SLICE_BYTES)
