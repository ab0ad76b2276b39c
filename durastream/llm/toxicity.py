"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled texts hold toxic ones too, so they can't serve as clean examples.  The non-negative
positive-unlabelled risk corrects for that: with the share of toxic texts (the class prior) known, the risk of the
clean texts is that of the unlabelled texts less the toxic ones' part, and it is kept from going below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from durastream.llm import texts as tx
from durastream.llm.frames import saved
from durastream.llm.hashed_text import Adam, WordTable, expand, sample_of_about, sigmoid

BITS = 20
#: Words are also known by their parts of these sizes, as insults are inflected and compounded.
SIZES = (4, 5, 6)


@dataclass(frozen=True)
class Training:
    #: Bounds of the two samples that are learned from.
    positives: int = 6_000
    unlabelled: int = 12_000
    #: Features that set toxic texts apart most, and the least number of toxic texts that have one.
    features: int = 1_000
    least_texts: int = 4
    steps: int = 600


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, part: pa.Array) -> dict[str, np.ndarray]:
        text, feature = selected(part, self.features)
        return {"score": sigmoid(self.bias + np.bincount(text, self.weights[feature], minlength=len(part)))}

    def scores(self, text: Column) -> Column:
        """A score from 0 to 1 for each whole text; a text without known features gets the lowest."""
        return tx.text_column(text, self.score, {"score": "double"}, 4 * tx.SLICE_BYTES)["score"]


def selected(part: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have which of some sorted features: text and place in ``features``, each pair once."""
    words = WordTable.of(tx.Texts(part))
    word, code = words.features(SIZES, BITS)
    places = np.full(2**BITS, -1, np.int32)
    places[features] = np.arange(len(features))
    at = places[code]
    known = at >= 0
    order = np.argsort(word[known], kind="stable")
    word, at = word[known][order], at[known][order]
    has = np.zeros(len(words.hashes), bool)
    has[word] = True
    places = np.flatnonzero(has[words.ids]) if len(words.ids) else np.zeros(0, np.int64)
    place, feature = expand(words.ids[places], word, at)
    pairs = np.unique(words.runs.text[places][place] * max(len(features), 1) + feature)
    return np.divmod(pairs, max(len(features), 1))


def _telling_features(examples: DataFrame, positives: int, unlabelled: int, how: Training) -> np.ndarray:
    """The features that occur in more of the toxic texts than chance explains, most certain first."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in tx.slices(batch.column(1)):
                toxic = batch.column(0).slice(done, len(part)).to_numpy(zero_copy_only=False).astype(bool)
                done += len(part)
                words = WordTable.of(tx.Texts(part))
                word, code = words.features(SIZES, BITS)
                order = np.argsort(word, kind="stable")
                text, seen = words.once()
                place, feature = expand(seen, word[order], code[order])
                text, feature = np.divmod(np.unique(text[place] * 2**BITS + feature), 2**BITS)
                found = [np.bincount(feature[toxic[text] == side], minlength=2**BITS) for side in (True, False)]
                some = np.flatnonzero(found[0] + found[1])
                yield pa.RecordBatch.from_pydict({"feature": some, "toxic": found[0][some], "other": found[1][some]})

    rate, base = F.col("toxic") / positives, (F.col("other") + 1) / (unlabelled + 2)
    certainty = (rate - base) / F.sqrt(base * (1 - base) / positives)
    total = examples.mapInArrow(counts, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    best = total.where((F.col("toxic") >= min(how.least_texts, positives)) & (certainty > 4)).orderBy(certainty.desc(), "feature").limit(how.features)
    return np.sort(best.select("feature").toArrow()["feature"].to_numpy())


def fit(toxic: DataFrame, unlabelled: DataFrame, prior: float, how: Training = Training()) -> ToxicityModel:
    """A linear classifier from two frames with ``doc_id`` and ``text``, sampled down to the bounds of ``how``.

    ``prior`` is the share of toxic texts among the unlabelled ones.
    """
    parts = [(toxic, True, how.positives), (unlabelled, False, how.unlabelled)]
    sides = [sample_of_about(frame, "doc_id", most, frame.count()).select(F.lit(side).alias("toxic"), F.coalesce("text", F.lit("")).alias("text")) for frame, side, most in parts]
    examples = saved(sides[0].unionAll(sides[1]), "toxicity-examples")
    sizes = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    features = _telling_features(examples, sizes[True], sizes[False], how)
    hits = tx.text_column(F.col("text"), lambda part: {"hits": _lists(*selected(part, features), len(part))}, {"hits": "array<int>"})
    rows = examples.select("toxic", hits["hits"].alias("hits")).toArrow()
    lists, is_toxic = rows["hits"].combine_chunks(), rows["toxic"].to_numpy().astype(bool)
    text, feature = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy())), lists.values.to_numpy()
    return ToxicityModel(features, *non_negative_risk(text, feature, len(features), is_toxic, prior, how.steps))


def _lists(text: np.ndarray, feature: np.ndarray, texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32), pa.array(feature.astype(np.int32)))


def non_negative_risk(text: np.ndarray, feature: np.ndarray, features: int, toxic: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and bias from pairs of text and feature, and a flag for each text: confirmed toxic, or unlabelled.

    They lower ``prior * R(toxic as 1) + max(0, R(unlabelled as 0) - prior * R(toxic as 0))``, where ``R`` is the mean
    logistic loss.  While the second term is below zero, steps raise it again.
    """
    weights, bias = np.zeros(features), np.full(1, -2.0)
    adam = Adam([weights, bias], 0.05)
    share = np.where(toxic, -prior / toxic.sum(), 1 / (~toxic).sum())
    for _ in range(steps):
        z = bias + np.bincount(text, weights[feature], minlength=len(toxic))
        clean_risk = share @ np.logaddexp(0, z)
        as_clean, as_toxic = share * sigmoid(z), np.where(toxic, share * sigmoid(-z), 0)
        slope = as_clean + as_toxic if clean_risk >= 0 else -as_clean
        adam.step([np.bincount(feature, slope[text], minlength=features) + 1e-5 * weights, np.array([slope.sum()])])
    return weights, float(bias[0])
