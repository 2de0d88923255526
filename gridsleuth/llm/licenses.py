"""License notices in texts, found by diagonal voting.

The hash of every run of three words of every text is joined with the positions of the same run in
known notices.  Each match votes for a diagonal: the word of the text at which the notice would
begin.  Diagonals next to each other, as added or left-out words make them, are merged into one span,
which counts if enough of the notice's runs stand in it, in a stretch of about its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsleuth.llm.words import ALPHANUMERIC, grams, split_words, whole_grams

GRAM = 3
#: Diagonals this near to each other are one span.
SLACK = 2
#: Share of a notice's runs that a span must hold.
COVERAGE = 0.7
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

#: Phrases that name a license by themselves, wherever they stand word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Common notices and openings of license texts.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "either version 3 of the license or at your option any later version"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
]


def notice_positions(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """(notice, label, exact, runs, at, gram): every run of words of the given notices, a few for each."""
    rows = []
    for k, (label, text) in enumerate([*phrases, *notices]):
        words = next(split_words(pa.array([text]), ALPHANUMERIC, lower=True))
        found = grams(words.hashes, GRAM).view(np.int64)
        if not len(found):
            raise ValueError(f"a notice needs at least {GRAM} words: {text!r}")
        rows += [(k, label, k < len(phrases), len(found), at, int(g)) for at, g in enumerate(found)]
    return spark.createDataFrame(rows, "notice int, label string, exact boolean, runs int, at int, gram long")


def word_runs(docs: DataFrame) -> DataFrame:
    """(row, pos, gram): the hash of every run of words of every text; ``docs`` has row and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in split_words(batch.column(1), ALPHANUMERIC, lower=True):
                within = np.flatnonzero(whole_grams(words.bounds, GRAM))
                row = words.rows()[within]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[words.first + row]), pa.array(within - words.bounds[row]),
                     pa.array(grams(words.hashes, GRAM)[within].view(np.int64))], ["row", "pos", "gram"])

    return docs.mapInArrow(run, "row long, pos long, gram long")


def find_notices(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                 coverage: float = COVERAGE) -> DataFrame:
    """Spans (row, label, exact, start, end, share) of ``docs`` (row, text) that hold a notice.

    ``exact`` spans are phrases that stand word for word, each place by itself.  Texts that are null,
    empty or under three words hold none.  Rows with an equal ``row`` must be equal; they count once.
    """
    known = notice_positions(docs.sparkSession, phrases, notices)
    votes = (word_runs(docs).join(F.broadcast(known), "gram")
             .groupBy("row", "notice", "label", "exact", "runs", (F.col("pos") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats"), F.min("pos").alias("start"), F.max("pos").alias("last")))

    exact = votes.where(F.col("exact") & (F.size("ats") == F.col("runs")))
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > SLACK
    spans = (votes.where("not exact").withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
             .groupBy("row", "notice", "label", "exact", "runs", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
                  F.min("start").alias("start"), F.max("last").alias("last"))
             .where((F.size("ats") >= coverage * F.col("runs"))
                    & (F.col("last") - F.col("start") < F.col("runs") * (1 + coverage) + SLACK)))
    return exact.select(*(out := ["row", "label", "exact", "start", (F.col("last") + GRAM).alias("end"),
                                  (F.size("ats") / F.col("runs")).alias("share")])).unionByName(spans.select(*out))


def label_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each of ``docs``: its key, n_words and what its license spans say.

    n_base, first_word, last_word and base_labels come from the phrases; labels from phrases and
    notices; score is the best share of a notice found.  Without any, counts and score are 0, the
    word positions null and the labels empty.  Repeated rows get equal answers.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    found = find_notices(rows.select("row", "text"))
    base = F.when(F.col("exact"), F.col("label"))
    labels = found.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    counted = rows.select("key", "row", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (counted.join(labels, "row", "left").drop("row").withColumnRenamed("key", key)
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return label_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
