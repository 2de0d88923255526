"""A text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: with the share of good texts known (the class prior), the risk of
calling bad texts good is the risk over unlabelled text less the prior times that over the positives.
That difference can fall below zero only by overfitting; the non-negative estimator then steps back
from it.  The model is a small network over the style of a text: kinds of characters, word lengths
and how much repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm.langid import fold
from gridsleuth.llm.words import grams, split_words, whole_grams

#: Training texts of each kind, about: trusted positives, and unlabelled ones.
TRAIN_TEXTS = 6000
GOOD = 0.7

_ALL = np.arange(256)
#: Kinds of bytes whose share in a text is a feature.
KINDS = np.stack([
    (_ALL >= 0x41) & (_ALL <= 0x5A),
    (_ALL >= 0x30) & (_ALL <= 0x39),
    _ALL >= 0x80,
    np.isin(_ALL, list(b".,;:?'\"-")),
    np.isin(_ALL, list(b"!#$%&*+/<=>@\\^_`{|}~[]()")),
    _ALL == 0x0A,
    _ALL == 0x20,
]).astype(np.float32)
N_FEATURES = len(KINDS) + 6


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]    # hidden weights and bias, output weights and bias


def style(column: pa.Array) -> np.ndarray:
    """N_FEATURES numbers for each whole text; null and empty texts have zeros."""
    out = np.zeros((len(column), N_FEATURES), np.float32)
    for words in split_words(column):
        n = len(words.bounds) - 1
        here = out[words.first:words.first + n]
        counts = np.diff(words.bounds)
        some = np.flatnonzero(counts)
        if not len(some):
            continue
        first = words.bounds[some]
        edge = words.start[first]
        last = words.end[words.bounds[some + 1] - 1]
        spans = np.stack([edge, last], axis=1).ravel()      # from the first word of each text to its last
        for k, kind in enumerate(KINDS):
            here[some, k] = np.add.reduceat(np.append(kind[words.data], np.float32(0)), spans)[::2] / (last - edge)
        length = (words.end - words.start).astype(np.float32)
        here[some, -6] = np.log1p(counts[some])
        here[some, -5] = np.add.reduceat(length, first) / counts[some]
        row = words.rows()
        here[:, -4] = _distinct(row, words.hashes, n)
        tail = KINDS[4][words.data[words.end - 1]]
        here[some, -3] = np.add.reduceat(tail, first) / counts[some]
        within = whole_grams(words.bounds, 3)
        here[:, -2] = _distinct(row[:len(within)][within], grams(words.hashes, 3)[within], n)
        here[some, -1] = np.add.reduceat((length <= 1).astype(np.float32), first) / counts[some]
    return out


def _distinct(row: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Distinct values of each row as a power of its number of values: 1 if nothing repeats."""
    keyed = values ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed)
    keyed = keyed[order]
    fresh = np.ones(len(keyed), bool)
    fresh[1:] = keyed[1:] != keyed[:-1]
    distinct = np.bincount(row[order][fresh], minlength=n)
    total = np.bincount(row, minlength=n)
    return np.where(total > 1, np.log1p(distinct) / np.log1p(np.maximum(total, 2)), 1.0)


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, (hidden @ layers[2] + layers[3])[:, 0]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60,
                            hidden: int = 16, rate: float = 0.01, batch: int = 512, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by Adam."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    layers = [rng.normal(0, 0.3, (p.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, (hidden, 1)), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(u)), max(1, len(u) // batch)):
            xp, xu = p[rng.integers(0, len(p), len(some))], u[some]
            x = np.concatenate([xp, xu])
            hid, out = _forward(x, layers)
            good = 1 / (1 + np.exp(-out))
            gp, gu = good[:len(xp)], good[len(xp):]
            bad_risk = np.logaddexp(0, out[len(xp):]).mean() - prior * np.logaddexp(0, out[:len(xp)]).mean()
            # gradients of the three risks by the output
            as_good = np.concatenate([prior * (gp - 1) / len(xp), np.zeros(len(xu))])
            as_bad = np.concatenate([-prior * gp / len(xp), gu / len(xu)])
            grad = (as_good + as_bad if bad_risk >= 0 else -as_bad)[:, None]
            back = (grad @ layers[2].T) * (1 - hid ** 2)
            step += 1
            for w, g, m, v in zip(layers, (x.T @ back, back.sum(axis=0), hid.T @ grad, grad.sum(axis=0)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, layers)


def fit_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None, train_texts: int = TRAIN_TEXTS,
                key: str = "doc_id", text: str = "text", seed: int = 0) -> QualityModel | None:
    """Fit on about ``train_texts`` positives and as many unlabelled texts, chosen by a hash of the key.

    ``labels`` has the key and ``quality``, 1 for good texts.  Its zeros serve only to estimate the
    prior where none is given.  None if there is no positive text.
    """
    found = labels.agg(F.count(F.when(F.col("quality") == 1, 1)).alias("good"), F.count("quality").alias("all")).first()
    if not found["good"]:
        return None
    prior = prior if prior is not None else min(0.98, found["good"] / found["all"])
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 20)) / (1 << 20)
    some_p, some_u = (min(1.0, train_texts / max(1, n)) for n in (found["good"], docs.count()))
    good = labels.where((F.col("quality") == 1) & (drawn < some_p)).select(F.col(key).alias("_good")).distinct()
    sample = (docs.select(key, text).where(drawn < max(some_p, some_u))
              .join(good, F.col(key) == F.col("_good"), "left")
              .select((F.col("_good").isNotNull()).alias("good"), (drawn < some_u).alias("web"), F.col(text).alias("text"))
              .where("good or web"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = style(batch.column(2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["good", "web", "style"])

    rows = sample.mapInArrow(measure, "good boolean, web boolean, style binary").toPandas()
    if not rows["good"].any():
        return None
    rows = rows.sort_values("style", kind="stable")
    x = np.stack([np.frombuffer(b, np.float32) for b in rows["style"]]).astype(float)
    return fit_positive_unlabelled(x[rows["good"]], x[rows["web"]] if rows["web"].any() else x, prior, seed=seed)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score) for every row; the score is 0 to 1, higher for better texts.

    Null and empty texts get the score of a text without any feature of good ones: 0.  Without a
    model every text scores 0.5.  Repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = style(batch.column(1))
            if model is None:
                good = np.full(len(x), 0.5)
            else:
                out = _forward(np.clip((x - model.mean) / model.scale, -8, 8), model.layers)[1]
                good = np.where(x[:, -6] > 0, 1 / (1 + np.exp(-np.clip(out, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(good)], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of three folds of four by document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = fold("doc_id", 4) == 2
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
