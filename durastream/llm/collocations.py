"""Phrases whose words belong together, by best-first growth from counted prefixes.

Everything is counted per language.  Words are parted by spaces and tabs, lie between punctuation or line ends, and
are lower-cased (A to Z).  A phrase of two or more words that occurs often enough is a candidate.  Cut in two, it
scores ``floor(2,000,000 * a / (l + r))``, where ``a`` counts the phrase and ``l`` and ``r`` its two parts; its
lowest-scoring cut counts.  A candidate is dropped if a longer one that holds it is about as frequent.

Phrases grow word by word, one pass over the texts for each length.  A longer phrase can't occur more often than what
it grows from, so the counts of a phrase and of its outer words bound the score of all that can grow from it.  Only
phrases whose bound reaches a language's least score grow, by any word on that side, so that every longer phrase that
may cover a good one is counted too.  That score starts at the rank in which the best pairs
lie, and falls until each language has as many phrases as asked for, so what was never counted can't be among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from durastream.llm import texts as tx
from durastream.llm.frames import saved
from durastream.llm.hashed_text import mixed

PIECE_END = tx.byte_set(".,;:!?\n\v\f\r")
WORD = ~(PIECE_END | tx.byte_set(" \t"))
#: Texts are counted together up to this size; Spark adds up the counts of a task before it shuffles them.
SLICE_BYTES = 1 << 21
#: What a phrase of a sieve may do: grow to the right, grow to the left, or be a part of a grown phrase.
RIGHT, LEFT, PART = range(3)
#: Each of the three has so many bits, 4 MB, however many phrases there are.
SIEVE_BITS = 1 << 25
COUNTED = "lang string, phrase string, a long"


@dataclass(frozen=True)
class Rules:
    most_words: int = 4
    least_count: int = 30
    #: A candidate is dropped if a longer one has at least this share of its count.
    covering_percent: int = 80
    #: Phrases returned for each language.
    kept: int = 2000
    #: The first least score is that of the pair at this many times ``kept``, and each later one lies this many times deeper.
    deeper: int = 4


def phrase_hashes(start: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """A number for each phrase from those of its language and of its words in order."""
    found = start
    for place, word in enumerate(words):
        found = mixed(found ^ word, place + 1)
    return found


def string_hashes(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


class Sieve:
    """The phrases that may grow, as bits at their hashes.

    Its size is fixed.  Two phrases that share a bit cost some needless counting but never lose a phrase.
    """

    def __init__(self, phrases: DataFrame, size: int):
        """``phrases`` of ``size`` words: ``lang``, ``phrase`` and two flags, ``right`` and ``left``.

        Single words and pairs are all counted, but only some of the longer phrases.
        """
        self.complete = size <= 2

        @F.arrow_udf("array<long>", F.ArrowUDFType.SCALAR)
        def places(lang: pa.Array, phrase: pa.Array, right: pa.Array, left: pa.Array) -> pa.Array:
            words = string_hashes(tx.Texts(phrase).runs(~tx.byte_set(" ")).strings()).reshape(-1, size)
            at = self.places(phrase_hashes(string_hashes(lang), list(words.T)))
            flags = np.stack([right.to_numpy(zero_copy_only=False), left.to_numpy(zero_copy_only=False), np.ones(len(at), bool)], 1).astype(bool)
            all_places = at[:, None] + np.arange(3) * SIEVE_BITS
            cuts = np.concatenate([[0], np.cumsum(flags.sum(1))])
            return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(all_places[flags]))

        place = phrases.select(F.explode(places("lang", "phrase", "right", "left")).alias("p")).select((F.col("p") + 1).alias("p"))  # Spark counts from 1
        parts = place.groupBy(F.bitmap_bucket_number("p").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
        self.bits = np.zeros(3 * SIEVE_BITS // 8, np.uint8)
        for part, bits in parts.collect():
            self.bits[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    @staticmethod
    def places(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(SIEVE_BITS)).astype(np.int64)

    def has(self, flag: int, places: np.ndarray) -> np.ndarray:
        places = places + flag * SIEVE_BITS
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)

    def grown(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether phrases may have grown, by the places of all their words but the last, and but the first."""
        grown = self.has(RIGHT, first) | self.has(LEFT, last)
        return grown & self.has(PART, first) & self.has(PART, last) if self.complete else grown


def phrases_in(langs: pa.Array, texts: tx.Texts, size: int, sieve: Sieve | None) -> pa.RecordBatch:
    """Counts of the texts' phrases of ``size`` words; for single words, also their sum as the empty phrase."""
    runs = texts.runs(WORD, lower=True)
    ids, words = runs.ids()
    coded = langs.dictionary_encode()
    lang = coded.indices.to_numpy()[runs.text].astype(np.int64)
    piece = np.cumsum(PIECE_END[texts.data])[runs.starts] + runs.text
    at = np.flatnonzero(piece[: len(piece) - size + 1] == piece[size - 1 :]) if len(piece) >= size else np.zeros(0, np.int64)
    if sieve and len(at):
        word, stop = string_hashes(words)[ids], len(ids) - size + 2
        places = sieve.places(phrase_hashes(string_hashes(coded.dictionary)[lang[:stop]], [word[k : k + stop] for k in range(size - 1)]))
        at = at[sieve.grown(places[at], places[at + 1])]
    codes = lang[at]
    for k in range(size):
        _, codes = np.unique(codes * max(len(words), 1) + ids[at + k], return_inverse=True)
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    at = at[first]
    parts = [words.take(pa.array(ids[at + k])) for k in range(size)]
    phrases = (pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]).cast(pa.string())
    names = coded.dictionary.take(pa.array(lang[at]))
    if size == 1:
        sums = np.bincount(lang, minlength=len(coded.dictionary))
        phrases = pa.concat_arrays([phrases, pa.array([""] * len(sums), pa.string())])
        names, counts = pa.concat_arrays([names, coded.dictionary]), np.concatenate([counts, sums])
    return pa.RecordBatch.from_arrays([names, phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "a"])


def frequent_phrases(documents: DataFrame, size: int, least: int, sieve: Sieve | None = None) -> DataFrame:
    """``lang``, ``phrase`` and count ``a`` of the phrases of ``size`` words that occur ``least`` times or more."""
    shared = documents.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in tx.slices(batch["text"], SLICE_BYTES):
                langs = batch["lang"].slice(start, len(part)).cast(pa.string())
                yield phrases_in(langs, tx.Texts(part), size, shared.value)
                start += len(part)

    counts = documents.mapInArrow(count, COUNTED).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counts.where((F.col("a") >= least) | (F.col("phrase") == ""))


def score(a: str, parts: str) -> Column:
    """``floor(2,000,000 * a / parts)``, exact for all 64-bit counts."""
    return F.expr(f"cast(cast({a} as decimal(20, 0)) * 2000000 div cast({parts} as decimal(20, 0)) as long)")


def scored(found: DataFrame, size: int, known: DataFrame) -> DataFrame:
    """Phrases with ``l``, ``r`` and ``score`` of their lowest-scoring cut, and the counts of their outer words.

    ``known`` has the counts of shorter phrases.  If a part isn't there, the phrase can't reach the least score, and
    its own score is null.
    """
    words = F.split("phrase", " ")
    cuts = F.array(*[F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("first"), F.array_join(F.slice(words, k + 1, size - k), " ").alias("rest")) for k in range(1, size)])
    parts = found.select("lang", "phrase", "a", F.inline(cuts))
    parts = parts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"], "left")
    parts = parts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"], "left")
    parts = parts.withColumn("cut", F.struct(score("a", "l + r").alias("score"), "k", "l", "r"))
    if size > 2:
        whole = F.count(F.col("l") + F.col("r")) == size - 1
        parts = parts.groupBy("lang", "phrase", "a").agg(F.when(whole, F.min("cut")).alias("cut"), F.max("l").alias("head"), F.max("r").alias("tail"))
    else:
        parts = parts.withColumns({"head": F.col("l"), "tail": F.col("r")})
    return parts.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "head", "tail")


def growing(phrases: DataFrame, least_scores: DataFrame) -> DataFrame:
    """Which phrases may grow on either side to one that reaches its language's least score."""
    right, left = score("a", "head + a"), score("a", "tail + a")
    return phrases.join(least_scores, "lang").select("lang", "phrase", (right >= F.col("least")).alias("right"), (left >= F.col("least")).alias("left"))


def score_at_rank(phrases: DataFrame, rank: int) -> DataFrame:
    """For each language a score that at least ``rank`` phrases reach, near the highest such; 0 if there are fewer."""
    steps = phrases.groupBy("lang", F.expr("score div 1000 * 1000").alias("step")).agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    return steps.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("step"))), F.lit(0)).alias("least"))


def surviving(candidates: DataFrame, covering_percent: int) -> DataFrame:
    """Candidates without a longer one of about their count.

    The part of such a longer phrase that has just one word more is a candidate too and at least as frequent, so
    phrases of one word more decide.
    """
    words = F.split("phrase", " ")
    size = F.size(words)
    parts = F.array(F.array_join(F.slice(words, F.lit(1), size - 1), " "), F.array_join(F.slice(words, F.lit(2), size - 1), " "))
    longer = candidates.where(size > 2).select("lang", "a", F.explode(parts).alias("phrase"))
    covers = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    left = candidates.join(covers, ["lang", "phrase"], "left")
    return left.where(F.col("longest").isNull() | (100 * F.col("longest") < covering_percent * F.col("a"))).drop("longest")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", rules: Rules = Rules()) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``n`` counts the language's words.  Ranks go by score, then count, both from the highest, then by the phrase's
    bytes.  A null language is ``und``; a null text has no words; repeated rows count each time; other columns don't
    matter; an empty table gives no rows.
    """
    documents = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = saved(frequent_phrases(documents, 1, rules.least_count), "words")
    words = counted.where("phrase != ''")
    always = {"right": F.lit(True), "left": F.lit(True)}
    pairs = frequent_phrases(documents, 2, rules.least_count, Sieve(words.withColumns(always), 1))
    pairs = saved(scored(pairs, 2, words), "pairs")
    found, depth = [], rules.kept
    open_languages = counted.select("lang").distinct()
    while True:
        depth *= rules.deeper
        least = saved(open_languages.join(score_at_rank(pairs, depth), "lang"), "least-scores")
        levels, known = [pairs.join(least.select("lang"), "lang", "left_semi")], words
        for size in range(3, rules.most_words + 1):
            known = known.unionByName(levels[-1].select("lang", "phrase", "a"))
            grown = frequent_phrases(documents, size, rules.least_count, Sieve(growing(levels[-1], least), size - 1))
            levels.append(saved(scored(grown, size, known), "phrases"))
        candidates = levels[0]
        for level in levels[1:]:
            candidates = candidates.unionByName(level)
        good = surviving(candidates, rules.covering_percent).join(least, "lang").where("score >= least")
        place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = saved(good.withColumn("rank", F.row_number().over(place).cast("long")).where(F.col("rank") <= rules.kept), "best-phrases")
        settled = best.groupBy("lang").agg(F.max("rank").alias("last"))
        unsettled = least.join(settled, "lang", "left").where((F.col("least") > 0) & (F.coalesce("last", F.lit(0)) < rules.kept))
        open_languages = saved(unsettled.select("lang"), "open-languages")
        found.append(best.join(open_languages, "lang", "left_anti"))
        if open_languages.isEmpty():
            break
        documents = documents.join(open_languages, "lang", "left_semi")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    sums = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return result.join(sums, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
