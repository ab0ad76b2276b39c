"""Quality rules on documents, and verdicts on the hosts that publish them.

Each document is tested by simple rules on its own text.  The failures are then summed by host.  A
host's failure rate is shrunk towards the rate of all hosts by a beta prior that is fitted to
the hosts themselves, so that a few bad pages don't condemn a small host.  Documents of a host whose
shrunk rate is too high go, whatever their own text looks like.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from durastream.llm import texts as tx
from durastream.llm.frames import free_name, saved

SYMBOLS = tx.byte_set("#*$%&|<>")
COUNTS = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "long")


def repeated(text: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Flags the items whose keys occur twice or more in their text."""
    order = np.lexsort((*keys, text))
    same = np.ones(max(len(order) - 1, 0), bool)
    for values in (text, *keys):
        ordered = values[order]
        same &= ordered[1:] == ordered[:-1]
    found = np.zeros(len(order), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def _count(part: pa.Array) -> dict[str, np.ndarray]:
    texts = tx.Texts(part)
    in_word = tx.NOT_SPACE[texts.data]
    words = texts.runs(tx.NOT_SPACE)
    ids, _ = words.ids()

    in_window = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = np.flatnonzero(words.text[2:] == words.text[:-2])
        pairs = ids[whole] * (ids.max() + 1) + ids[whole + 1]
        again = whole[repeated(words.text[whole], pairs, ids[whole + 2])]
        for shift in range(3):
            in_window[again + shift] = True

    lines = texts.runs(tx.NOT_NEWLINE)
    filled = texts.between(in_word, lines.starts, lines.ends) > 0
    line_text, line_ids = lines.text[filled], lines.ids()[0][filled]
    distinct = np.unique(line_text * (len(lines) + 1) + line_ids) // (len(lines) + 1)
    per_text = lambda rows: np.bincount(rows, minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": texts.between(in_word & tx.CHARACTER_START[texts.data], texts.offsets[:-1], texts.offsets[1:]),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": per_text(line_text) - per_text(distinct),
        "n_repeat_words": per_text(words.text[in_window]),
    }


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text."""
    return tx.text_column(text, _count, COUNTS)


@dataclass(frozen=True)
class Rules:
    """When a document fails, and when its host does."""

    min_words: int = 50
    #: Largest share, in percent, of words in three-word windows that the text repeats.
    max_repeated_percent: int = 50
    #: Largest shrunk failure rate of a host.
    max_host_rate: float = 0.75

    def failed(self, counts: Column) -> Column:
        return (counts.n_words < self.min_words) | (100 * counts.n_repeat_words > self.max_repeated_percent * counts.n_words)


def host_verdicts(tested: DataFrame, host: str, failed: str, rules: Rules = Rules()) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``host_rejected``.

    The beta prior comes from the hosts' mean rate and from the variance between them that
    sampling does not explain.  Where hosts don't differ beyond chance, all get about the mean rate.
    Documents without a host are in no host's figures.
    """
    hosts = (
        tested.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    seen = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("documents")).alias("per_document"),
    ).first()
    mean = min(max(seen["mean"] or 0.0, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    between = max((seen["variance"] or 0.0) - chance * (seen["per_document"] or 0.0), chance * 1e-4)
    strength = max(chance / between - 1, 1e-3)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", shrunk > rules.max_host_rate)


def judge(documents: DataFrame, host: str = "source", text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Every document with its ``counts``, ``base_failed`` and ``kept``.

    ``documents`` should hold only the columns to return, as all are written once between the two
    passes.  A null or empty text has no words, so it fails.  Repeated rows are judged each.  A
    document without a host is judged by its own text alone.
    """
    counts = text_counts(F.col(text))
    tested = documents.withColumn("counts", counts).drop(text)
    tested = saved(tested.withColumn("base_failed", rules.failed(F.col("counts"))), "rule-failures")
    hosts = host_verdicts(tested, host, "base_failed", rules).select("host", "host_rejected")
    kept = ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    return tested.join(hosts, F.col(host) == F.col("host"), "left").withColumn("kept", kept).drop("host", "host_rejected")


def keep_good(documents: DataFrame, host: str = "source", text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The documents that pass the rules and whose host does, with their own columns.

    The texts are tested twice, once for the hosts' figures and once to choose, so that no copy of
    the corpus is written.
    """
    counts = free_name(documents, "counts")
    tested = documents.withColumn(counts, text_counts(F.col(text)))
    narrow = tested.select(F.col(host).alias("host"), rules.failed(F.col(counts)).alias("failed"))
    rejected = saved(host_verdicts(narrow, "host", "failed", rules).where("host_rejected").select("host"), "rejected-hosts")
    good = tested.where(~rules.failed(F.col(counts))).drop(counts)
    return good.join(rejected, good[host] == rejected["host"], "left_anti")
