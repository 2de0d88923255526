"""Language identification with error-correcting output codes.

Every language gets a codeword of -1 and +1.  For each bit a binary classifier over hashed byte
trigrams tells the languages with +1 from those with -1; its answer is the mean log-odds of a
text's trigrams.  A text gets the language whose codeword has the least loss, each bit weighted by
how well it separates the training texts.  If a second codeword is almost as near, the text is
flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm.columns import with_text_columns
from gridsleuth.llm.words import LOWER, slices, utf8

UNKNOWN = "und"
FEATURES = 1 << 16
#: Training texts taken of each language, about; chosen by a hash of the text.
TRAIN_TEXTS = 2000
#: A text is ambiguous if its two nearest languages' scores differ by less than this.
AMBIGUOUS = 0.02
SHARPNESS = 8.0
#: Counts of features are added as whole multiples of 1 / COUNT_UNIT, so that their order changes nothing.
COUNT_UNIT = 1 << 32
#: Tasks whose counts one task adds up.
ADDED_AT_ONCE = 32
_LETTER = regex.compile(r"\p{L}")


class Codebook(NamedTuple):
    languages: list[str]
    codes: np.ndarray     # languages x bits, -1 or +1
    weights: np.ndarray   # features x bits: log-odds
    bits: np.ndarray      # weight of each bit, summing to 1


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """Codewords for n languages: every way to split up to 5, else the best apart of 50 random books."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 5:
        rows = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(rows).T.astype(float)
    rng, width = np.random.default_rng(seed), max(15, int(np.ceil(10 * np.log2(n))))
    best, apart = None, -1
    for _ in range(50):
        book = rng.choice([-1.0, 1.0], size=(n, width))
        book[:, np.abs(book.sum(axis=0)) == n] *= np.where(np.arange(n) % 2, 1, -1)[:, None]
        nearest = ((width - book @ book.T) / 2 + width * np.eye(n)).min()
        if nearest > apart:
            best, apart = book, nearest
    return best


def trigrams(data: np.ndarray) -> np.ndarray:
    """A 16-bit feature for each run of three bytes, A-Z folded."""
    d = LOWER[data].astype(np.uint32)
    if len(d) < 3:
        return np.zeros(0, np.uint16)
    h = (d[:-2] << np.uint32(16)) | (d[1:-1] << np.uint32(8)) | d[2:]
    return ((h * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)


def _text_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(features, first feature of each text, number of features of each text), some texts at a time."""
    data, offsets = utf8(column)
    for i, j in slices(offsets, 2 << 20):
        at = offsets[i:j + 1] - offsets[i]
        yield trigrams(data[offsets[i]:offsets[j]]), at[:-1], np.maximum(np.diff(at) - 2, 0)


def _bit_margins(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean log-odds of each text for each bit; 0 for texts under three bytes."""
    out = [np.zeros((0, weights.shape[1]))]
    for grams, first, n in _text_slices(column):
        upto = np.zeros((len(first), weights.shape[1]))
        some = np.flatnonzero(n)
        if len(some):
            edges = np.stack([first[some], first[some] + n[some]], axis=1).ravel()
            for b in range(weights.shape[1]):
                values = np.append(weights[:, b][grams], np.float32(0))
                upto[some, b] = np.add.reduceat(values, edges)[::2]
        out.append(upto / np.maximum(n, 1)[:, None])
    return np.concatenate(out)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", train_texts: int = TRAIN_TEXTS,
                  seed: int = 0) -> Codebook:
    """Fit codewords and bit classifiers on about ``train_texts`` texts of every language.

    Rows without text or language teach nothing.  Every task counts the features of its own rows; tasks
    add up the counts of others until one array is left for the driver, whatever the size of the corpus.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(found)
    codes = codewords(len(languages), seed)
    if len(languages) < 2:
        return Codebook(languages, codes, np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    chance = F.create_map(*itertools.chain.from_iterable(
        (F.lit(k), F.lit(min(1.0, train_texts / n))) for k, n in found.items()))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) / (1 << 20)
    sample = rows.where(drawn < chance[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((len(languages), FEATURES)), 0
        for batch in batches:
            seen += len(batch)
            at = np.array([languages.index(x) for x in batch.column(0).to_pylist()])
            for k in np.unique(at):
                for grams, first, n in _text_slices(batch.column(1).filter(pa.array(at == k))):
                    # every text weighs the same, so that a few long ones don't decide
                    weight = np.zeros(len(grams) + 1)
                    some = n > 0
                    np.add.at(weight, first[some], 1 / n[some])
                    np.add.at(weight, (first + n)[some], -1 / n[some])
                    total[k] += np.bincount(grams, weights=np.cumsum(weight)[:-1], minlength=FEATURES)
        if seen:
            yield as_batch(np.rint(total * COUNT_UNIT).astype(np.int64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                part = np.frombuffer(part.as_py(), np.int64)
                total = part if total is None else total + part
        if total is not None:
            yield as_batch(total)

    def as_batch(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    counted = sample.mapInArrow(count, "counts binary")
    tasks = counted.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // ADDED_AT_ONCE)
        counted = counted.repartition(tasks).mapInArrow(add, "counts binary")
    parts = counted.collect()
    total = np.frombuffer(parts[0]["counts"], np.int64) if parts else np.zeros(len(languages) * FEATURES, np.int64)
    total = total.reshape(len(languages), FEATURES) / COUNT_UNIT
    share = (total + 1e-4) / (total + 1e-4).sum(axis=1, keepdims=True)
    sides = [np.stack([share[codes[:, b] == s].mean(axis=0) for b in range(codes.shape[1])], axis=1) for s in (1, -1)]
    weights = np.log(sides[0] / sides[1])
    # what the texts of each language answer on average, in the direction of its codeword
    answers = (share @ weights) * codes
    bits = np.maximum(answers.min(axis=0), 1e-3)
    return Codebook(languages, codes, weights.astype(np.float32), bits / bits.sum())


def decode(margins: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(language index, score, lead over the second) for each row of bit answers, by weighted logistic loss."""
    loss = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * book.codes[None]) @ book.bits
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    likely /= likely.sum(axis=1, keepdims=True)
    order = np.sort(likely, axis=1)
    lead = order[:, -1] - order[:, -2] if likely.shape[1] > 1 else np.ones(len(likely))
    best = likely.argmax(axis=1)
    return best, likely[np.arange(len(likely)), best], lead


def identify(docs: DataFrame, book: Codebook, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_ambiguous.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no language
    was learned.  Columns of the input pass through; those with the three names are replaced.
    Repeated rows get the same answer.  An empty table gives an empty result.
    """
    def score(column: pa.Array) -> list[pa.Array]:
        readable = np.array([t is not None and _LETTER.search(t) is not None for t in column.to_pylist()], bool)
        if book.languages and len(column):
            best, likely, lead = decode(_bit_margins(column, book.weights), book)
        else:
            readable[:] = False
            best, likely, lead = np.zeros(len(column), int), np.zeros(len(column)), np.zeros(len(column))
        names = [book.languages[k] if ok else UNKNOWN for k, ok in zip(best, readable)]
        return [pa.array(names, pa.string()), pa.array(np.where(readable, likely, 0.0)),
                pa.array(readable & (lead < AMBIGUOUS))]

    return with_text_columns(docs, text, {"lang_pred": "string", "lang_score": "double", "lang_ambiguous": "boolean"},
                             score)


def fold(key: str, folds: int) -> Column:
    """A fold number from a row's key: CRC-32 of its text, null as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three folds of four by document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    book = fit_languages(docs.where(~held_out))
    out = identify(docs.select("doc_id", "text"), book)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred",
                      F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))
