"""Phrase mining against counting everything in plain Python."""

import random
import re
from collections import Counter

import pytest

from durastream.llm import collocations


def phrases_of(words, sizes):
    return [" ".join(words[i : i + size]) for size in sizes for i in range(len(words) - size + 1)]


def counted_in_full(rows, rules):
    """Every phrase counted, scored and compared with every longer one."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            own.update(phrases_of(re.findall(r"[^ \t]+", piece), range(1, rules.most_words + 1)))
    result = set()
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if " " not in phrase)
        often = {phrase: a for phrase, a in own.items() if " " in phrase and a >= rules.least_count}
        covered = {part for longer, n in often.items() for part in phrases_of(longer.split(" "), range(2, longer.count(" ") + 1)) if 100 * n >= rules.covering_percent * own[part]}
        best = []
        for phrase, a in often.items():
            words = phrase.split(" ")
            parts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // (left + right), k, (left, right)) for k, (left, right) in enumerate(parts))
            if phrase not in covered:
                best.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[: rules.kept], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return result


def made_up_rows(seed):
    """Texts of invented words, some of which mostly occur together, with odd spacing and marks."""
    rng = random.Random(seed)
    fixed = [[f"{a}{k}" for k in range(rng.randint(2, 5))] for a in "pqrstuvwxyz"]
    rows = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 60)):
            words += rng.choice(fixed) if rng.random() < 0.3 else [rng.choice("aBcdé") * rng.randint(1, 2)]
        rows.append(("".join(w + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]) for w in words), rng.choice(["en", "en", "fr", None])))
    return rows


@pytest.mark.parametrize("kept, deeper", [(3, 2), (30, 2), (1000, 4)])
def test_equals_a_full_count(spark, kept, deeper):
    rules = collocations.Rules(least_count=4, kept=kept, deeper=deeper)
    rows = made_up_rows(kept) + [(None, "en"), ("", "de"), ("x " * 3000, "en"), ("same words here. " * 9, None)]
    documents = spark.createDataFrame([(*row, "0", 1) for row in rows], "text string, lang string, phrase string, a int")
    found = collocations.collocations(documents, rules=rules).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == counted_in_full(rows, rules)


def test_a_longer_phrase_covers_although_its_end_was_not_counted(spark):
    """``b c d`` can't score well, as ``b`` and ``d`` are everywhere, but ``a b c d`` covers ``a b c``."""
    rules = collocations.Rules(least_count=4, kept=2, deeper=1)
    rows = [("a b c d. " * 20 + "b. d. " * 2000 + "p q. r s. " * 5, "en")]
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), rules=rules).collect()
    assert set(map(tuple, found)) == counted_in_full(rows, rules)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_scores_are_exact_for_counts_beyond_32_bits(spark):
    counts = spark.createDataFrame([(9_000_000_000_000_001, 18_000_000_000_000_003)], "a long, parts long")
    assert counts.select(collocations.score("a", "parts")).first()[0] == 2_000_000 * 9_000_000_000_000_001 // 18_000_000_000_000_003
