"""The language of a text: first its family, then the language within the family.

Both steps are linear support vector machines over hashed words and letter groups.  One machine per family tells it from the
others; within a family, one machine for each pair of languages does nothing but tell these two apart.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from durastream.llm import texts as tx
from durastream.llm.hashed_text import Adam, WordTable, expand, sigmoid

BITS = 16
SIZES = (2, 3, 4)
UNKNOWN = "und"
#: Languages by family.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "da", "sv", "no", "nb", "nn", "is", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "pl", "cs", "sk"),
    "baltic": ("lt", "lv"),
    "finnic": ("fi", "et"),
    "indic": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
}


@dataclass(frozen=True)
class Training:
    #: Bound of the sample for each language.
    texts: int = 1_000
    passes: int = 6
    batch: int = 128


@dataclass
class LanguageModel:
    languages: list[str]
    families: list[list[int]]
    #: The two sides of each machine, as lists of languages, and its weights.
    machines: list[tuple[list[int], list[int]]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 2**BITS)))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def predict(self, part: pa.Array) -> dict[str, object]:
        """The winning language of each text and how sure the machines are; ``und`` and 0 without letters."""
        texts = tx.Texts(part)
        words = WordTable.of(texts, tx.LETTERS)
        word, feature = words.features(SIZES, BITS)
        counts = np.bincount(word, minlength=len(words.hashes))
        total = lambda values: np.bincount(words.runs.text, values[words.ids], minlength=len(part))
        size = np.maximum(total(counts), 1)
        by_word = (np.bincount(word, w[feature], minlength=len(words.hashes)) for w in self.weights)
        margins = np.array([total(values) / size + b for values, b in zip(by_word, self.biases, strict=True)]).reshape(len(self.machines), len(part))
        family_margins, sure = np.zeros((len(self.families), len(part))), np.ones(len(part))
        pairs = {}
        for (one, other), margin in zip(self.machines, margins, strict=True):
            if one in self.families:
                family_margins[self.families.index(one)] = margin
            else:
                pairs[one[0], other[0]] = margin
        best = np.zeros(len(part), np.int64)
        chosen = family_margins.argmax(0) if self.families else best
        if len(self.families) > 1:
            sure = sigmoid(2 * family_margins.max(0))
        for number, members in enumerate(self.families):
            votes = np.zeros((len(members), len(part)))
            for (a, one), (b, other) in itertools.combinations(enumerate(members), 2):
                votes[a] += sigmoid(2 * pairs[one, other])
                votes[b] += sigmoid(-2 * pairs[one, other])
            here = chosen == number
            best[here] = np.array(members)[votes.argmax(0)][here]
            if len(members) > 1:
                sure = np.where(here, sure * votes.max(0) / (len(members) - 1), sure)
        # beyond ASCII there are digits, dashes and signs as well
        letters = pc.match_substring_regex(words.strings, r"\p{L}").to_numpy(zero_copy_only=False).astype(float)
        known = (total(letters) > 0) & bool(self.languages)
        return {"lang_pred": [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], "score": np.where(known, sure, 0.0)}

    def predictions(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text."""
        return tx.text_column(text, self.predict, {"lang_pred": "string", "score": "double"}, 4 * tx.SLICE_BYTES)


def fit(examples: DataFrame, how: Training = Training(), families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Learns from rows of ``text`` and ``lang``.  About ``how.texts`` distinct texts of each language are used, each once."""
    code = F.xxhash64("text", F.lit("sample"))
    counts = {row["lang"]: row["count"] for row in examples.select("lang", code).distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    family_of = {language: family for family, members in families.items() for language in members}
    grouped: dict[str, list[int]] = {}
    for number, language in enumerate(languages):
        grouped.setdefault(family_of.get(language, language), []).append(number)
    model = LanguageModel(languages, list(grouped.values()))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for language in languages for x in (language, min(1.0, how.texts / counts[language]))])
    chosen = examples.where(F.pmod(code, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text").distinct()

    def measure(part: pa.Array) -> dict[str, object]:
        words = WordTable.of(tx.Texts(part), tx.LETTERS)
        word, feature = words.features(SIZES, BITS)
        order = np.argsort(word, kind="stable")
        found = []
        for start, stop in itertools.pairwise(words.runs.first):
            ids, times = np.unique(words.ids[start:stop], return_counts=True)
            place, features = expand(ids, word[order], feature[order])
            found.append(np.bincount(features, times[place], minlength=2**BITS))
        used = [np.flatnonzero(row) for row in found]
        return {"features": used, "shares": [row[u] / max(row.sum(), 1) for row, u in zip(found, used, strict=True)]}

    measured = tx.text_column(F.col("text"), measure, {"features": "array<int>", "shares": "array<double>"})
    rows = chosen.select("lang", measured.alias("m")).select("lang", "m.*").toArrow()
    lists = rows["features"].combine_chunks()
    text, feature = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy())), lists.values.to_numpy()
    value = rows["shares"].combine_chunks().values.to_numpy()
    language = np.searchsorted(languages, rows["lang"].to_pylist())
    everything = range(len(languages))
    if len(model.families) > 1:
        model.machines = [(members, [n for n in everything if n not in members]) for members in model.families]
    model.machines += [([a], [b]) for members in model.families for a, b in itertools.combinations(members, 2)]
    trained = [_machine(text, feature, value, np.isin(language, one) * 1 - np.isin(language, other), how) for one, other in model.machines]
    model.weights = np.array([w for w, _ in trained]).reshape(-1, 2**BITS)
    model.biases = np.array([b for _, b in trained])
    return model


def _machine(text: np.ndarray, feature: np.ndarray, value: np.ndarray, side: np.ndarray, how: Training) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, both sides weighing the same; texts of side 0 take no part."""
    taking_part = np.flatnonzero(side)
    batches = max(1, len(taking_part) // how.batch)
    batch_of = np.full(len(side), -1)
    batch_of[taking_part] = np.random.default_rng(5).permutation(len(taking_part)) % batches
    order = np.argsort(batch_of[text], kind="stable")
    text, feature, value = text[order], feature[order], value[order]
    cuts = np.searchsorted(batch_of[text], np.arange(batches + 1))
    weight = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)) * batches
    weights, bias = np.zeros(2**BITS), np.zeros(1)
    adam = Adam([weights, bias], 1.0)
    for _ in range(how.passes):
        for number, (start, stop) in enumerate(itertools.pairwise(cuts)):
            texts, features, values = text[start:stop], feature[start:stop], value[start:stop]
            margin = side * (np.bincount(texts, weights[features] * values, minlength=len(side)) + bias)
            slope = np.where(batch_of == number, -2 * weight * side * np.maximum(0, 1 - margin), 0)
            adam.step([np.bincount(features, slope[texts] * values, minlength=2**BITS) + 1e-7 * weights, np.array([slope.sum()])])
    return weights, float(bias[0])
