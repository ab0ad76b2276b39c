"""From raw documents to the token ids of a clean training corpus, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  The first four return documents as they came, less those that they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from durastream.llm import bpe, near_duplicates, phrase_index, quality_rules
from durastream.llm.frames import free_name, saved
from durastream.llm.jobs import tokenizer_file, toxicity_model
from durastream.session import read_table

TOXIC = 0.7


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key of their id and text, as ids may be null or repeated."""
    key = free_name(docs, "document_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    return quality_rules.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below ``TOXIC``."""
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.scores(F.col("text")) < TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    keyed, key = _with_key(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, key)
    rows = saved(groups.groupBy("component", "key").agg(F.count("*").alias("rows")), "group-keys")
    kept = rows.groupBy("component").agg(F.min(F.struct("key", "rows")).alias("kept")).select("kept.*")
    # Most documents are the only one of their group, so the keys of the others are listed: it is a short list to compare the texts' rows with.
    others = rows.select("key", "rows").join(kept.select("key", F.lit(True).alias("kept")), "key", "left").where("kept is null or rows > 1")
    others = saved(others.select("key", F.col("kept").isNotNull().alias("kept")), "repeated-documents")
    single = keyed.join(others, keyed[key] == others["key"], "left_anti")
    repeated = keyed.join(others.where("kept"), keyed[key] == others["key"], "left_semi")
    return single.unionAll(repeated.dropDuplicates([key])).drop(key)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no 10-word passage of a benchmark item."""
    keyed, key = _with_key(docs)
    index = phrase_index.saved_index(keyed, key)
    found = phrase_index.search(index, read_table(spark, data_dir, "benchmark"))
    leaked = saved(found.where(F.size("matches") > 0).select(F.col("key").alias("leaked")).distinct(), "leaked-documents")
    return keyed.join(leaked, keyed[key] == leaked["leaked"], "left_anti").drop(key)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the decoded text."""
    return bpe.encoded_rows(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
