"""Hashed features of words, worked out once for each distinct word of a slice; and bounded training samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from durastream.llm import texts as tx


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit numbers from others."""
    x = (values + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@dataclass
class WordTable:
    """The words of some texts: the number of each, and a hash and the string of each number's word."""

    runs: tx.Runs
    ids: np.ndarray
    hashes: np.ndarray
    strings: pa.Array

    @classmethod
    def of(cls, texts: tx.Texts, member: np.ndarray = tx.LETTERS_AND_DIGITS) -> "WordTable":
        runs = texts.runs(member, lower=True)
        ids, strings = runs.ids()
        return cls(runs, ids, pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False), strings)

    def once(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct words: text and word numbers."""
        pairs = np.unique(self.runs.text * len(self.hashes) + self.ids)
        return np.divmod(pairs, max(len(self.hashes), 1))

    def features(self, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Features of the distinct words: a word's number and a feature's, below ``2**bits``.

        They are the word itself, and its parts of ``sizes`` bytes, where a mark stands for each end of the word.
        """
        _, offsets, data = self.strings.buffers()
        if not len(self.strings):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cuts = np.frombuffer(offsets, np.int64)[: len(self.strings) + 1]
        word = np.repeat(np.arange(len(self.strings)), np.diff(cuts) + 2)
        padded = np.full(len(word), 32, np.uint64)
        padded[np.arange(cuts[-1]) + 2 * np.repeat(np.arange(len(self.strings)), np.diff(cuts)) + 1] = np.frombuffer(data, np.uint8)[: cuts[-1]]
        words, codes = [np.arange(len(self.hashes))], [mixed(self.hashes, 1)]
        for size in sizes:
            inside = np.flatnonzero(word[size - 1 :] == word[: max(len(word) - size + 1, 0)])
            code = np.zeros(len(inside), np.uint64)
            for place in range(size):
                code = code * np.uint64(257) + padded[inside + place]
            words.append(word[inside])
            codes.append(mixed(code, size + 1))
        return np.concatenate(words), (np.concatenate(codes) >> np.uint64(64 - bits)).astype(np.int64)


def expand(keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the values listed under it: the key's place and the value."""
    first, last = (np.searchsorted(sorted_keys, keys, side) for side in ("left", "right"))
    counts = last - first
    place = np.repeat(np.arange(len(keys)), counts)
    return place, values[first[place] + np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)]


def hash_limit(most: int, total: int) -> int | None:
    """Of ``total`` rows with evenly spread 64-bit hashes, about ``most`` lie below this; None if all are wanted."""
    return None if total <= most else most * 2**64 // total - 2**63


def sample_of_about(frame: DataFrame, key: str, most: int, total: int) -> DataFrame:
    """About ``most`` of a frame's ``total`` rows, chosen by a hash of their key; all if there are fewer."""
    limit = hash_limit(most, total)
    return frame if limit is None else frame.where(F.xxhash64(F.col(key), F.lit("sample")) < F.lit(limit))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Adam:
    """Gradient steps of adapted size for a few arrays."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.means, self.squares = ([np.zeros_like(a) for a in arrays] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for array, mean, square, gradient in zip(self.arrays, self.means, self.squares, gradients, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            array -= rate * mean / (np.sqrt(square) + 1e-8)
