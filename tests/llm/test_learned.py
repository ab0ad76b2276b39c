"""Classifiers by their accuracy on texts they have not seen, and near duplicates by brute force.

All texts are random words made up for the tests.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from durastream.llm import components, hashed_text, jobs, language_id, near_duplicates, quality_classifier, toxicity

random.seed(3)
SYLLABLES = {"en": ["th", "er", "ing", "wh", "ed"], "de": ["sch", "ung", "ein", "pf", "ü"], "fr": ["eau", "é", "oi", "que", "aux"], "es": ["ción", "ñ", "ll", "os", "rr"]}


def text_of(language: str, words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[language], k=random.randint(1, 4))) for _ in range(words))


def test_languages(spark):
    rows = [(language, text_of(language, random.randint(5, 60))) for language in SYLLABLES for _ in range(60)]
    model = language_id.fit(spark.createDataFrame(rows, "lang string, text string"))
    unseen = [(language, text_of(language, 20)) for language in SYLLABLES for _ in range(25)] + [("und", None), ("und", ""), ("und", "12 – 34!")]
    found = spark.createDataFrame(unseen, "lang string, text string").select("lang", model.predictions(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.95
    assert all(0 <= r.p.score <= 1 for r in found)
    assert {r.p.lang_pred for r in found if r.lang == "und"} == {"und"}
    nothing = language_id.fit(spark.createDataFrame([], "lang string, text string"))
    assert nothing.predict(pa.array(["text"]))["lang_pred"] == ["und"]


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    used = []
    monkeypatch.setattr(language_id, "_machine", lambda text, feature, value, side, how: (used.append(len(side)), (np.zeros(2**language_id.BITS), 0.0))[1])
    rows = [(language, text_of(language, 20)) for language in ("en", "de") for _ in range(30)]
    language_id.fit(spark.createDataFrame(rows + rows[:1] * 500, "lang string, text string"))
    assert set(used) == {60}


def test_toxicity_learns_from_unlabelled_texts(spark):
    def row(number: int, toxic: bool) -> tuple[int, str]:
        words = text_of("en", 40).split()
        if toxic:
            words[5:5] = ["blork" + random.choice(["", "s", "ing"]), "zagnut"]
        return number, " ".join(words)

    toxic = [row(n, True) for n in range(120)]
    unlabelled = [row(1000 + n, n % 5 == 0) for n in range(500)] + [(None, None)]
    model = toxicity.fit(*(spark.createDataFrame(rows, "doc_id long, text string") for rows in (toxic, unlabelled)), 0.2)
    score = lambda texts: model.score(pa.array(texts, pa.string()))["score"]
    assert (score([row(0, True)[1] for _ in range(100)]) >= 0.7).mean() > 0.95
    assert (score([row(0, False)[1] for _ in range(100)] + ["", None]) < 0.7).mean() > 0.95
    empty = toxicity.fit(*(spark.createDataFrame([], "doc_id long, text string") for _ in range(2)), 0.0)
    assert empty.score(pa.array(["x"]))["score"][0] < 0.01


def test_quality(spark):
    def row(good: int) -> tuple[int, str]:
        words = text_of(random.choice([*SYLLABLES]), random.randint(30, 90)).split()
        return good, " ".join(words) if good else " | ".join(w.upper() + "!!" for w in words)

    model = quality_classifier.fit(spark.createDataFrame([row(int(n % 4 > 0)) for n in range(600)], "good int, text string"))
    unseen = [row(n % 2) for n in range(100)]
    scores = model.score(pa.array([text for _, text in unseen]))["score"]
    assert ((scores >= 0.3) == [bool(good) for good, _ in unseen]).mean() > 0.95
    assert len(model.score(pa.array(["", None], pa.string()))["score"]) == 2


def test_factorisation_identity():
    rng = np.random.default_rng(0)
    size = 2**quality_classifier.BITS
    model = quality_classifier.QualityModel(np.zeros((0, 0)), rng.normal(size=size), rng.normal(size=(3, size)), np.array([0.5]))
    feature, value = np.array([3, 9, 200]), np.array([0.5, 1.0, 2.0])
    odds, _ = model.forward(np.zeros(3, int), feature, value, 1)
    v = model.vectors[:, feature] * value
    pairs = sum(v[:, i] @ v[:, j] for i in range(3) for j in range(i))
    assert odds[0] == pytest.approx(0.5 + model.weights[feature] @ value + pairs)


def test_near_duplicates(spark):
    base = [text_of(random.choice([*SYLLABLES]), 120) for _ in range(30)]
    near = [" ".join("changed" if i == n else w for i, w in enumerate(base[n].split())) for n in range(10)]
    far = [" ".join(base[n].split()[:40] + text_of("en", 80).split()) for n in range(10, 20)]
    texts = [*base, *near, *far, base[0], base[0], None, "", "two words", "two words", "two other"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.key: r.component for r in near_duplicates.near_duplicate_groups(frame).collect()}
    groups = {frozenset(k for k in found if found[k] == c) for c in found.values()}
    n = len(base) + len(near) + len(far)
    want = {frozenset({0, 30, n, n + 1}), frozenset({n + 2, n + 3}), frozenset({n + 4, n + 5})} | {frozenset({i, 30 + i}) for i in range(1, 10)}
    assert {g for g in groups if len(g) > 1} == want
    assert near_duplicates.near_duplicate_groups(frame.limit(0)).count() == 0


def test_similarity_and_samples_agree():
    common = near_duplicates.WordWeights(np.zeros(0, np.uint64), np.zeros(0))
    words = text_of("de", 4000).split()
    other = words[:3000] + text_of("fr", 1000).split()
    a, b = pa.array([" ".join(words)]), pa.array([" ".join(other)])
    exact = near_duplicates.similarities(a, b, 5, common)[0]
    left, right = (near_duplicates.Shingles.of(x, 5, common).signature(1, 2048) for x in (a, b))
    assert exact == pytest.approx(0.6, abs=0.05)
    assert (left == right).mean() == pytest.approx(exact, abs=0.05)


def test_near_copies_of_short_texts_meet(spark):
    texts = []
    for words in (9, 10, 14, 24, 40, 60):
        for _ in range(50):
            text = text_of("en", words - 1) + f" last{len(texts)}"
            texts += [text, text + " more"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.key: r.component for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert sum(found[n] == found[n + 1] for n in range(0, len(texts), 2)) >= 0.98 * len(texts) / 2
    assert len(set(found.values())) >= len(texts) / 2


def test_near_copies_in_a_large_group_are_found_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    words = text_of("en", 130).split()
    texts = [" ".join(text_of("de", 1) if random.random() < share else w for w in words) for share in (0.005, 0.01, 0.02, 0.03) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.key: r.component for r in near_duplicates.near_duplicate_groups(frame).collect()}
    common = near_duplicates.word_weights(frame, "text")
    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    near = near_duplicates.similarities(*(pa.array([texts[p[side]] for p in pairs]) for side in (0, 1)), 5, common) >= 0.8
    want = list(range(len(texts)))
    for a, b in (p for p, is_near in zip(pairs, near, strict=True) if is_near):
        want = [want[a] if c == want[b] else c for c in want]
    assert len(set(want)) > 5
    assert all((found[a] == found[b]) <= (want[a] == want[b]) for a, b in pairs)
    assert len(set(found.values())) <= len(set(want)) + 2


def test_a_group_of_near_copies_is_joined_by_fewer_links_than_texts():
    """Every two of the first 60 made-up texts are similar; the last one is like no other."""
    words = text_of("en", 130).split()
    texts = pa.array([" ".join("changed" if i == n else w for i, w in enumerate(words)) for n in range(60)] + [text_of("de", 130)])
    common = near_duplicates.WordWeights(np.zeros(0, np.uint64), np.zeros(0))
    sets = near_duplicates.ShingleSets(texts, 5, common)
    left, right = np.triu_indices(len(texts), 1)
    exact = near_duplicates.similarities(texts.take(pa.array(left)), texts.take(pa.array(right)), 5, common)
    assert [s for n in range(len(texts) - 1) for s in sets.similarities(n, np.arange(n + 1, len(texts)))] == pytest.approx(exact)
    links = list(near_duplicates.joining_pairs(np.arange(len(texts)), sets, iter([(left[:500], right[:500]), (left[500:], right[500:])]), 0.8))
    assert len(links) == 59
    assert {n for link in links for n in link} == set(range(60))


def test_unrelated_texts_of_a_million_words_share_no_band():
    common = near_duplicates.WordWeights(np.zeros(0, np.uint64), np.zeros(0))
    numbers = np.random.default_rng(5).integers(0, 10**6, (2, 10**6))
    one, other = (near_duplicates.Shingles.of(pa.array([" ".join(map(str, n))]), 5, common).signature(1, 256)[0] for n in numbers)
    assert (one == other).mean() < 0.1


def test_components(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 150)} | {200: 200, 201: 200}


def test_samples_stay_whole_in_tables_of_any_size(spark):
    """The share of rows below the limit gives the wanted number, also for tables far larger than a test can hold."""
    for total in (100_000, 12_000_000_001, 50_000_000_000, 10**15):
        assert (hashed_text.hash_limit(6_000, total) + 2**63) / 2**64 * total == pytest.approx(6_000, rel=0.001)
    ids = spark.range(20_000)
    assert hashed_text.sample_of_about(ids, "id", 30_000, 20_000).count() == 20_000
    assert hashed_text.sample_of_about(ids, "id", 2_000, 20_000).count() == pytest.approx(2_000, rel=0.1)


def test_documents_are_scored_for_toxicity_by_other_documents_labels(spark, tmp_path):
    """Columns, folds and threshold of the job, on made-up texts of which every fifth holds a made-up insult."""
    rows = [(i, f"plain words number {i % 89} about the weather" + (" you zorgish blatherer" if i % 5 == 0 else "")) for i in range(900)]
    spark.createDataFrame([*rows, (None, None), (901, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i, _ in rows if i % 2] + [(i, 1) for i in range(0, 900, 10)] + [(5000, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.document_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == 902
    for row in found:
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    assert np.mean([row.predicted == (row.doc_id % 5 == 0) for row in found if row.held_out and row.doc_id < 900]) > 0.95
