"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns one row per input row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from durastream.llm import bpe, byte_bpe, collocations, html_text, language_id, near_duplicates, periodic_runs, phrase_index, quality_classifier, quality_rules, token_counts, toxicity
from durastream.llm.frames import fold, saved
from durastream.llm.hashed_text import sample_of_about
from durastream.session import read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the words that lie in 10-word windows of benchmark items, and those items.

    ``items_sha256`` is the digest of the items' ids, sorted as strings and joined by commas.  Items
    without an id mark words but are not listed.
    """
    documents, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    index = phrase_index.saved_index(documents)
    found = phrase_index.search(index, items)
    names = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    hit = phrase_index.hit_words(F.col("matches"))
    return found.select(F.col("key").alias("doc_id"), "n_words", hit.alias("n_hit"), names.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it and its host pass the rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return quality_rules.judge(documents).select("doc_id", "counts.*", "base_failed", "kept")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's .json file, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and byte-level tokens of each document, and whether it has more tokens than ``limit``."""
    documents = read_table(spark, data_dir, "documents")
    counts = token_counts.token_counts(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    counted = documents.select("doc_id", counts.alias("counts"))
    return counted.select("doc_id", "counts.*", (F.col("counts.n_tokens") > limit).alias("over_limit"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document by the word-end tokenizer, with digests of the ids and of the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    codes = bpe.encoded(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return documents.select("doc_id", codes.alias("codes")).select("doc_id", "codes.*")


def document_byte_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document by the byte-level tokenizer for many languages, with digests of the ids and the decoded text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two to four words in each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def periodic_run_summary(documents: DataFrame) -> DataFrame:
    """For each document, its periodic runs of words: how many, the one that repeats most often, and digests.

    ``documents`` has ``doc_id`` and ``text``.  Of runs that repeat equally often the first counts, then the one of
    the smaller period.  Without runs, its four columns are null.
    """
    found = documents.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    more = F.aggregate("runs", F.element_at("runs", 1), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("best", F.when(F.size("runs") > 0, more)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near duplicates: the smallest doc_id of the group, and the group's size."""
    groups = saved(near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents")), "document-groups")
    sizes = groups.groupBy("component").agg(F.min("key").alias("group_id"), F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("key").alias("doc_id"), "group_id", "group_size")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from the documents of folds 0 and 2 of three; the labels of fold 1 stay unseen.

    The toxic examples are chosen among the labels, so that the list of their ids is small and no text is shuffled.
    """
    learned = fold("doc_id", 3) != 1
    known = labels.where(learned & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    texts = documents.where(learned).select("doc_id", "text")
    chosen = sample_of_about(known.where("toxic = 1").select("doc_id"), "doc_id", toxicity.Training.positives, n_toxic)
    return toxicity.fit(texts.join(F.broadcast(chosen), "doc_id", "left_semi"), texts, n_toxic / max(n_known, 1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, and whether it is 0.7 or more."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity_model(documents, labels)
    scored = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), model.scores(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of good quality for each document, and whether it is 0.3 or more.

    The labels of fold 0 of five stay unseen.
    """
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    known = labels.where((fold("doc_id", 5) != 0) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("good")).distinct()
    chosen = sample_of_about(known, "doc_id", quality_classifier.Training.texts, known.count())
    model = quality_classifier.fit(documents.select("doc_id", "text").join(chosen, "doc_id"))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.scores(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by its text.  The languages of fold 0 of five stay unseen."""
    documents = read_table(spark, data_dir, "documents")
    learned = (fold("doc_id", 5) != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull()
    model = language_id.fit(documents.where(learned).select("text", "lang"))
    found = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.predictions(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", html_text.main_texts(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
