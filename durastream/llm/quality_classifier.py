"""A factorisation machine that scores the quality of a text.

Its features are the text's distinct words, hashed, and statistics of its structure, each as a step on a scale.  Every
feature has a weight and a short vector, and the product of two vectors is the weight of the pair.  The sum over
all pairs is half the square of the sum less the sum of the squares, so scoring takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from durastream.llm import texts as tx
from durastream.llm.hashed_text import Adam, WordTable, mixed, sigmoid

BITS = 15
#: Steps on the scale of each structure statistic.
STEPS = 12
STATISTICS = ("bytes", "symbols", "marks", "capitals", "digits", "word_length", "distinct_words", "repeated_words", "line_length", "repeated_lines", "spaces")
_SETS = {
    "symbols": tx.byte_set("#*$%&|<>@^~=_+/\\{}[]"),
    "marks": tx.byte_set("!?.,;:"),
    "capitals": tx.byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": tx.byte_set("0123456789"),
    "spaces": ~tx.NOT_SPACE,
}


@dataclass(frozen=True)
class Training:
    #: Bound of the sample that is learned from.
    texts: int = 12_000
    factors: int = 4
    passes: int = 12
    batch: int = 256
    rate: float = 0.02
    shrink: float = 1e-6


def statistics(texts: tx.Texts, words: WordTable, text: np.ndarray) -> np.ndarray:
    """The structure statistics of each text, a column for each of ``STATISTICS``; ``text`` has an entry for each distinct word."""
    size = np.diff(texts.offsets)
    share = lambda part, whole: part / np.maximum(whole, 1)
    lines = texts.runs(tx.NOT_NEWLINE)
    line_ids, _ = lines.ids()
    once = np.unique(lines.text * (len(lines) + 1) + line_ids) // (len(lines) + 1)
    again = np.flatnonzero((words.ids[1:] == words.ids[:-1]) & (words.runs.text[1:] == words.runs.text[:-1]))
    count = lambda rows: np.bincount(rows, minlength=len(texts))
    found = {name: share(texts.count(member), size) for name, member in _SETS.items()} | {
        "bytes": np.log1p(size),
        "word_length": share(texts.count(tx.LETTERS_AND_DIGITS), words.runs.counts),
        "distinct_words": share(count(text), words.runs.counts) * np.log1p(words.runs.counts),
        "repeated_words": share(count(words.runs.text[again]), words.runs.counts),
        "line_length": np.log1p(share(size, lines.counts)),
        "repeated_lines": 1 - share(count(once), lines.counts),
    }
    return np.column_stack([found[name] for name in STATISTICS])


def _measure(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hashed feature of each distinct word, and the statistics."""
    texts = tx.Texts(part)
    words = WordTable.of(texts)
    text, word = words.once()
    return text, (mixed(words.hashes, 31) >> np.uint64(64 - BITS)).astype(np.int64)[word], statistics(texts, words, text)


@dataclass
class QualityModel:
    """``scales`` has the limits between steps for each statistic; its features follow those of the words."""

    scales: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: np.ndarray

    def features(self, text: np.ndarray, word: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature and value; the words of a text share a length of one, as each statistic has."""
        steps = [2**BITS + n * STEPS + np.searchsorted(scale, stats[:, n]) for n, scale in enumerate(self.scales)]
        counts = np.bincount(text, minlength=len(stats))
        rows = np.concatenate([text, np.tile(np.arange(len(stats)), len(steps))])
        return rows, np.concatenate([word, *steps]), np.concatenate([1 / np.sqrt(counts[text]), np.ones(len(stats) * len(steps))])

    def forward(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each text, and its sum of vectors."""
        total = lambda values: np.bincount(text, values, minlength=texts)
        vectors = self.vectors[:, feature] * value
        sums = np.stack([total(v) for v in vectors])
        pairs = (sums**2).sum(0) - total((vectors**2).sum(0))
        return self.bias[0] + total(self.weights[feature] * value) + pairs / 2, sums

    def score(self, part: pa.Array) -> dict[str, np.ndarray]:
        return {"score": sigmoid(self.forward(*self.features(*_measure(part)), len(part))[0])}

    def scores(self, text: Column) -> Column:
        """The probability of good quality for each whole text; empty texts have one too."""
        return tx.text_column(text, self.score, {"score": "double"})["score"]


def fit(examples: DataFrame, how: Training = Training()) -> QualityModel:
    """Learns from rows of ``text`` and ``good`` (0 or 1).  Tasks measure the texts; only hashed features reach the driver."""

    def measure(part: pa.Array) -> dict[str, object]:
        text, word, stats = _measure(part)
        cuts = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
        rows = np.arange(len(part) + 1, dtype=np.int32) * len(STATISTICS)
        return {"words": pa.ListArray.from_arrays(cuts, pa.array(word.astype(np.int32))), "stats": pa.ListArray.from_arrays(rows, pa.array(stats.ravel()))}

    measured = tx.text_column(F.col("text"), measure, {"words": "array<int>", "stats": "array<double>"})
    rows = examples.select(F.col("good").cast("double").alias("good"), measured.alias("m")).select("good", "m.*").toArrow()
    good, random = rows["good"].to_numpy(), np.random.default_rng(7)
    size = 2**BITS + len(STATISTICS) * STEPS
    vectors = random.normal(0, 0.05, (how.factors, size))
    if not len(rows):
        return QualityModel(np.zeros((len(STATISTICS), STEPS - 1)), np.zeros(size), vectors * 0, np.zeros(1))
    words = rows["words"].combine_chunks()
    stats = rows["stats"].combine_chunks().values.to_numpy().reshape(len(rows), -1)
    cuts, words = words.offsets.to_numpy(), words.values.to_numpy().astype(np.int64)
    scales = np.quantile(stats, np.arange(1, STEPS) / STEPS, axis=0).T
    model = QualityModel(scales, np.zeros(size), vectors, np.zeros(1))
    adam = Adam([model.weights, model.vectors, model.bias], how.rate)
    for _ in range(how.passes):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // how.batch)):
            text = np.repeat(np.arange(len(chosen)), np.diff(cuts)[chosen])
            word = np.concatenate([words[cuts[i] : cuts[i + 1]] for i in chosen])
            text, feature, value = model.features(text, word, stats[chosen])
            odds, sums = model.forward(text, feature, value, len(chosen))
            slope = (sigmoid(odds) - good[chosen]) / len(chosen)
            by_feature = lambda values: np.bincount(feature, values, minlength=size)
            own = slope[text] * value
            on_vectors = [by_feature(own * (s[text] - v[feature] * value)) for s, v in zip(sums, model.vectors, strict=True)]
            adam.step([by_feature(own) + how.shrink * model.weights, np.stack(on_vectors) + how.shrink * model.vectors, np.array([slope.sum()])])
    return model
