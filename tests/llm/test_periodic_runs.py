"""Periodic runs against a search of every period in plain Python."""

import random
import re

import numpy as np
import pytest

from durastream.llm import periodic_runs


def every_run(words, least, times):
    """Every maximal stretch of every period, kept under its smallest period."""
    periods = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                periods.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts(seed, least):
    """Random words with loops put in: of changing periods, nested, side by side and with single changed words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            loop = rng.choices("abé", k=rng.randint(1, 12))
            if rng.random() < 0.3:
                loop = loop * 4 + ["x"]
            words += loop * rng.randint(1, 9) + loop[: rng.randint(0, len(loop))]
            if words and rng.random() < 0.3:
                words[rng.randrange(len(words))] = "y"
            words += rng.choices("abcdefgh", k=rng.randint(0, least))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least, times", [(24, 3), (5, 2), (7, 3)])
def test_equals_a_search_of_every_period(spark, least, times):
    odd = [None, "", " \n ", "a " * 23, " a" * 24, "ab\tab\n" * 5000, "a b c " * 7 + "a", "Fib " + "a b a a b " * 40]
    texts = made_up_texts(least, least) + odd + [" ".join(map(str, range(30_000)))]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, runs int")
    found = rows.select("i", periodic_runs.periodic_runs(rows["text"], least, times).alias("found")).orderBy("i").collect()
    assert len(found) == len(texts)
    for (_, (runs, rest)), text in zip(found, texts, strict=True):
        words = re.findall(r"[^ \t-\r]+", text or "")
        if len(words) < 20_000:
            assert list(map(tuple, runs)) == every_run(words, least, times), text
        assert rest == collapsed(words, map(tuple, runs))


def test_agreement_from_any_two_places():
    rng = np.random.default_rng(3)
    symbols = periodic_runs.numbered(np.concatenate([rng.integers(0, 2, 200), np.zeros(90, np.int64), np.tile(rng.integers(0, 3, 17), 9)]))
    grammar = periodic_runs.Grammar(symbols)
    a, b = rng.integers(0, len(symbols) + 1, (2, 3000))
    for forward in (True, False):
        for x, y, n in zip(a, b, grammar.agree(a, b, forward), strict=True):
            if x != y:
                one, other = (symbols[x:], symbols[y:]) if forward else (symbols[:x][::-1], symbols[:y][::-1])
                size = min(len(one), len(other))
                assert n == np.append(one[:size] != other[:size], True).argmax()


def test_an_empty_table_has_no_runs(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(periodic_runs.periodic_runs(rows["text"])).collect() == []
