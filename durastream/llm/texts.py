"""Text columns as byte arrays: words, lines and per-text sums without a Python loop.

A UTF-8 text can be split on any set of ASCII characters by looking at its bytes
alone, so a whole Arrow batch is split with a few array operations.  Nulls are
read as empty texts.
"""

from __future__ import annotations

import ctypes
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

#: Texts are worked on in slices of about this many bytes, so that working arrays stay small
#: whatever the batch size.  A longer text is a slice of its own.
SLICE_BYTES = 1 << 19


def byte_set(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """256 flags: the bytes of these ASCII characters, and those of all other characters if asked."""
    flags = np.zeros(256, bool)
    flags[list(characters.encode("ascii"))] = True
    flags[128:] = beyond_ascii
    return flags


LETTERS_AND_DIGITS = byte_set(string.ascii_letters + string.digits, beyond_ascii=True)
LETTERS = byte_set(string.ascii_letters, beyond_ascii=True)
NOT_SPACE = ~byte_set(" \t\n\v\f\r")
NOT_NEWLINE = ~byte_set("\n")
#: The first byte of each character; the others only continue it.
CHARACTER_START = np.arange(256) & 0xC0 != 0x80

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Runs:
    """The words (or lines) of some texts, in order."""

    def __init__(self, texts: "Texts", member: np.ndarray, lower: bool = False):
        inside = member[texts.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        filled = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
        begins[filled] = inside[filled]
        #: Byte positions of the first byte and after the last byte of each word.
        self.starts = np.flatnonzero(begins)
        self._bytes = texts.data[inside]
        if lower:
            self._bytes = _LOWER[self._bytes]
        self._cuts = np.append(np.flatnonzero(begins[inside]), len(self._bytes)).astype(np.int64)
        self.ends = self.starts + np.diff(self._cuts)
        #: Words before each text, and the text of each word.
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(self._cuts), pa.py_buffer(self._bytes))

    def ids(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the words by number."""
        coded = self.strings().dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary


class Texts:
    """An Arrow string array as one byte array and the offsets of its texts."""

    def __init__(self, array: pa.Array):
        if array.null_count:
            array = pc.fill_null(array, "")
        array = array.cast(pa.large_string())
        _, offsets, data = array.buffers()
        cuts = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[cuts[0] : cuts[-1]] if data and cuts[-1] else np.zeros(0, np.uint8)
        self.offsets = cuts - cuts[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, member: np.ndarray) -> np.ndarray:
        """Bytes of a set in each text."""
        return self.between(member[self.data], self.offsets[:-1], self.offsets[1:])

    @staticmethod
    def between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sums of ``values[start:end]``."""
        kind = np.int64 if values.dtype.kind in "bui" else np.float64
        total = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
        return total[ends] - total[starts]

    def runs(self, member: np.ndarray, lower: bool = False) -> Runs:
        return Runs(self, member, lower)


def slices(array: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string array, each of one text or of at most ``max_bytes``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(array):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield array.slice(start, stop - start)
        start = stop


def give_back_memory() -> None:
    """Free memory goes back to the system.  Arrow and the C library would keep it, and a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
_ARROW_TYPES |= {f"array<{name}>": pa.list_(kind) for name, kind in _ARROW_TYPES.items()}


def worked(array: pa.Array, work: Callable[[pa.Array], dict[str, object]], fields: dict[str, str], max_bytes: int = SLICE_BYTES) -> Iterator[pa.StructArray]:
    """``work`` on each slice of a text array, with its named columns as one struct array."""
    kind = pa.struct([pa.field(name, _ARROW_TYPES[of]) for name, of in fields.items()])
    for part in slices(array, max_bytes):
        found = work(part)
        found = pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in kind], fields=list(kind))
        give_back_memory()
        yield found


def by_slice(array: pa.Array, work: Callable[[pa.Array], dict[str, object]], fields: dict[str, str], max_bytes: int = SLICE_BYTES) -> pa.Array:
    """The results of all slices as one struct array."""
    parts = list(worked(array, work, fields, max_bytes))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([pa.field(name, _ARROW_TYPES[of]) for name, of in fields.items()]))


def text_column(text: Column, work: Callable[[pa.Array], dict[str, object]], fields: dict[str, str], max_bytes: int = SLICE_BYTES) -> Column:
    """``work`` as a Spark column: a struct of ``fields`` (name to type) for each text.

    Only the texts go to Python.  Marked as not deterministic, so that Spark runs it once however
    many of its fields are read.
    """

    def run(array: pa.Array) -> pa.Array:
        return by_slice(array, work, fields, max_bytes)

    kind = F.arrow_udf(run, ", ".join(f"{name} {of}" for name, of in fields.items()), F.ArrowUDFType.SCALAR)
    return kind.asNondeterministic()(text)


def text_rows(rows: DataFrame, text: str, work: Callable[[pa.Array], dict[str, object]], fields: dict[str, str], max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``rows`` with ``fields`` in place of their texts.

    Unlike :func:`text_column`, it sends the results of each slice on at once, so that large ones are never held for a whole batch.
    """
    others = rows.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for found in worked(batch.column(batch.num_columns - 1), work, fields, max_bytes):
                kept = [column.slice(done, len(found)) for column in batch.columns[:-1]]
                done += len(found)
                yield pa.RecordBatch.from_arrays(kept + found.flatten(), names=[*batch.schema.names[:-1], *fields])

    added = StructType.fromDDL(", ".join(f"{name} {of}" for name, of in fields.items()))
    schema = StructType([*others.schema.fields, *added.fields])
    return rows.select(*others.columns, text).mapInArrow(run, schema)
