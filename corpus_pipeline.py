"""From raw documents to token records for training a language model.

Each stage takes (spark, docs, data_dir) and returns documents; ``run`` writes its result to the
shared folder and reads it back for the next one, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm import decontamination, langid, mixing, near_duplicates, records
from gridsleuth.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out texts without letters and texts that are as much one language as another."""
    marked = langid.identify(docs, langid.fit_languages(docs))
    return marked.where((F.col("lang_pred") != langid.UNKNOWN) & ~F.col("lang_ambiguous")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    marked = decontamination.mark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources get their target shares of the words."""
    taken = mixing.mix_sources(docs, mixing.n_words(F.col("text")))
    return (taken.withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.repeats")))).select(*docs.columns))


def token_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the documents as token records and returns the index of what was written."""
    return records.encoded_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mix", mixed),
    ("records", token_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the index of the records written."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}-{name}")
        docs = spark.read.parquet(f"{folder}/{k}-{name}")
    return docs
