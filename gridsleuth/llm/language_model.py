"""Scores of texts under a log-bilinear language model with a two-level softmax.

The model predicts each word from the two before it: first the class of the word, then the word within
its class.  Frequent words and the end of a text are classes of their own; all other words, never seen
ones too, belong to the class of their ending.  Classes of both kinds grow in number with the vocabulary,
so every counted word has a place.  With a and b the vectors of the two words before, class c has
probability exp((a + b) q_c + bias_c) / Z(a, b).  Training uses noise-contrastive estimation, which
needs no Z.  For scoring, one matrix product of exponentials gives Z for all pairs of contexts, so every
probability is normalised.  Words of one ending divide the probability of their class by their counts, with
one count added to each and one kept for words never seen.

Counts cover all training texts.  The most frequent words' counts, a bounded number, go to every task;
all other words are joined with theirs.  Training is data-parallel: tasks train on their own texts
and the weights are averaged after each round; each training text is used once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm.langid import fold
from gridsleuth.llm.words import mix, split_words
from gridsleuth.session import new_run_dir

#: Words that are classes of their own, and classes of endings, for each square root of the distinct words.
OWN, ENDINGS = 4, 1
#: Words, and groups of endings, that differ as contexts.
CONTEXT_WORDS, CONTEXT_ENDINGS = 600, 400
WIDTH = 16
ROUNDS = 3
NOISE = 256
BATCH = 8192
#: Classes whose exponentials are summed at a time.
SUMMED = 4096
#: Most words whose counts every task holds.
FREQUENT = 1 << 17
#: Trained weights that the driver averages at a time; more are averaged in tasks first.
AVERAGED = 64
#: Distinct words that a task counts before it passes them on.
COUNTED = 2_000_000
#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x2545F4914F6CDD1D)
#: The class, and the context, of the end of a text.
STOP = 0


class Tokens(NamedTuple):
    """Tokens of some consecutive texts: words with A-Z folded, then one end for each text."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    ending: np.ndarray      # the last two bytes of each word


def tokens(column: pa.Array) -> Iterator[Tokens]:
    """The tokens of a text column, some texts at a time."""
    for words in split_words(column, lower=True):
        n = len(words.bounds) - 1
        bounds = words.bounds + np.arange(n + 1)
        hashes, ending = np.full(bounds[-1], END), np.zeros(bounds[-1], np.uint16)
        at = np.arange(len(words.hashes)) + words.rows()
        hashes[at] = words.hashes
        before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint16)
        ending[at] = (before << np.uint16(8)) | words.data[words.end - 1]
        yield Tokens(words.first, bounds, hashes, ending)


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, n, ending): how often each token stands in ``texts`` (text)."""
    def merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        token, n, ending = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(token)
        token = token[order]
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        return token[first], np.add.reduceat(n[order], first), ending[order[first]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in tokens(batch.column(0)):
                if not len(part.hashes):
                    continue
                token, at, n = np.unique(part.hashes, return_index=True, return_counts=True)
                parts.append((token, n, part.ending[at]))
                held += len(parts[-1][0])
                if held > 2 * COUNTED:
                    parts = [merge(parts)]
                    held = len(parts[0][0])
                    if held > COUNTED:
                        yield as_batch(parts.pop())
                        held = 0
        if parts:
            yield as_batch(merge(parts))

    def as_batch(counted: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        token, n, ending = counted
        return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n.astype(np.int64)),
                                           pa.array(ending.astype(np.int32))], ["token", "n", "ending"])

    return (texts.mapInArrow(count, "token long, n long, ending int").groupBy("token")
            .agg(F.sum("n").alias("n"), F.max("ending").alias("ending")))


class LogBilinear:
    """Vectors of the contexts before (near, far) and of the predicted class, with its bias."""

    def __init__(self, near: np.ndarray, far: np.ndarray, word: np.ndarray, bias: np.ndarray):
        self.near, self.far, self.word, self.bias = (np.asarray(w, np.float32) for w in (near, far, word, bias))

    @classmethod
    def unigram(cls, share: np.ndarray, contexts: int, width: int = WIDTH, seed: int = 0) -> LogBilinear:
        """A model that starts from each class's share of the tokens."""
        rng = np.random.default_rng(seed)
        near, far, word = (rng.normal(0, 0.1, (n, width)) for n in (contexts, contexts, len(share)))
        return cls(near, far, word, np.log(share))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.near, self.far, self.word, self.bias]

    def train(self, far: np.ndarray, near: np.ndarray, word: np.ndarray, share: np.ndarray, seed: int,
              rate: float = 0.01) -> None:
        """One pass over the events with noise words drawn by ``share``, by Adam."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        noise_log, n = np.log(NOISE * share).astype(np.float32), len(share)
        order = rng.permutation(len(word))
        batch = min(BATCH, max(256, len(order) // 50))
        for step, at in enumerate(range(0, len(order), batch), 1):
            f, a, w = (x[order[at:at + batch]] for x in (far, near, word))
            noise = rng.choice(n, NOISE, p=share)
            context = self.far[f] + self.near[a]
            predicted = self.word[w]
            right = np.einsum("ij,ij->i", context, predicted) + (self.bias - noise_log)[w]
            wrong = context @ self.word[noise].T + (self.bias - noise_log)[noise]
            right = _sigmoid(right) - 1
            wrong = _sigmoid(wrong)
            to_context = right[:, None] * predicted + wrong @ self.word[noise]
            by_word = _add_rows(w, right[:, None] * context, n)
            np.add.at(by_word, noise, wrong.T @ context)
            by_bias = np.bincount(w, weights=right, minlength=n) + np.bincount(noise, weights=wrong.sum(axis=0), minlength=n)
            grads = (_add_rows(a, to_context, len(self.near)), _add_rows(f, to_context, len(self.far)), by_word, by_bias)
            now = rate * (1 - at / len(order)) / (1 - 0.9 ** step) * np.sqrt(1 - 0.99 ** step)
            for x, g, m, v in zip(self.weights, grads, first, second):
                g = (g / len(w)).astype(np.float32)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                x -= now * m / (np.sqrt(v) + 1e-7)

    @cached_property
    def totals(self) -> np.ndarray:
        """log Z for each pair of near and far contexts."""
        parts = range(0, len(self.word), SUMMED)
        near = lambda i: (self.near @ self.word[i:i + SUMMED].T + self.bias[i:i + SUMMED]).astype(float)
        far = lambda i: (self.far @ self.word[i:i + SUMMED].T).astype(float)
        top = [np.max([x(i).max(axis=1) for i in parts], axis=0)[:, None] for x in (near, far)]
        return np.log(sum(np.exp(near(i) - top[0]) @ np.exp(far(i) - top[1]).T for i in parts)) + top[0] + top[1].T

    def log_probabilities(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each class after the two contexts before it."""
        return np.einsum("ij,ij->i", self.near[near] + self.far[far], self.word[word]) + self.bias[word] - self.totals[near, far]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _add_rows(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of rows by index."""
    order = np.argsort(at.astype(np.uint16) if n <= 1 << 16 else at, kind="stable")
    at = at[order]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[at[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


class Vocabulary:
    """Frequent tokens in order of hash with their counts, and the classes of all words.

    ``endings`` has a row (ending, words, count) for each ending in the training texts.
    """

    def __init__(self, token: np.ndarray, n: np.ndarray, ending: np.ndarray, endings: np.ndarray):
        self.token, self.n = token, n
        self.total, self.distinct = int(endings[:, 2].sum()), int(endings[:, 1].sum())
        root = int(np.ceil(np.sqrt(self.distinct)))
        own = np.lexsort((token, -n))
        own = own[token[own] != END][:OWN * root]
        self.own, self.groups = 1 + len(own), max(1, ENDINGS * root)
        self.classes = self.of_ending(ending)
        grouped = np.zeros((self.own + self.groups, 2))      # words and count of each class
        np.add.at(grouped, self.of_ending(endings[:, 0]), endings[:, 1:])
        for at in (own, np.flatnonzero(token == END)):
            np.subtract.at(grouped, self.classes[at], np.stack([np.ones(len(at)), n[at]], axis=1))
        # as contexts, only the most frequent words are told apart from others of their ending
        self.context = np.arange(self.own + self.groups)
        self.context[self.own:] = CONTEXT_WORDS + np.arange(self.groups) % CONTEXT_ENDINGS
        self.context[CONTEXT_WORDS:self.own] = self.context[self.classes[own]][CONTEXT_WORDS - 1:]
        self.classes[own] = np.arange(1, self.own)
        self.classes[token == END] = STOP
        #: what the counts of a class's words, plus one each, and one for words never seen, add up to
        self.within = np.where(np.arange(len(grouped)) < self.own, 1, grouped.sum(axis=1) + 1)
        sizes = grouped[:, 1] + 1
        sizes[1:self.own] += n[own]
        sizes[STOP] += n[token == END].sum()
        self.share = sizes / sizes.sum()

    def of_ending(self, ending: np.ndarray) -> np.ndarray:
        """The class of words with an ending that are none of their own."""
        return self.own + (mix(ending.astype(np.uint64) + np.uint64(1)) % np.uint64(self.groups)).astype(np.int64)

    def find(self, part: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """(count, class) of each token; count -1 for those that are not frequent."""
        word = np.where(part.hashes == END, STOP, self.of_ending(part.ending))
        if not len(self.token):
            return np.full(len(word), -1), word
        at = np.minimum(np.searchsorted(self.token, part.hashes), len(self.token) - 1)
        hit = self.token[at] == part.hashes
        return np.where(hit, self.n[at], -1), np.where(hit, self.classes[at], word)

    def before(self, word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(far, near): contexts of the two tokens before each one; the end before a text begins."""
        near = np.append(STOP, self.context[word[:-1]])
        near[bounds[:-1]] = STOP
        far = np.append(STOP, near[:-1])
        far[bounds[:-1]] = STOP
        return far, near


def frequent_tokens(counts: DataFrame, most: int = FREQUENT) -> Vocabulary:
    """The tokens with the greatest counts, at most ``most``: all above a threshold."""
    size = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("tokens"), F.sum("n").alias("n")).collect()
    held, least = 0, None
    for r in sorted(sizes, key=lambda r: -r["size"]):
        held += r["tokens"]
        if held > most:
            break
        least = r["size"]
    rows = counts.where(size >= least if least is not None else F.lit(False)).toPandas()
    token = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token)
    endings = counts.groupBy("ending").agg(F.count("*"), F.sum("n")).collect()      # two bytes: at most 65,536
    return Vocabulary(token[order], rows["n"].to_numpy(np.int64)[order], rows["ending"].to_numpy(np.int64)[order],
                      np.array(sorted(map(tuple, endings)), np.int64).reshape(-1, 3))


def fit_model(texts: DataFrame, vocabulary: Vocabulary, part: Column, rounds: int = ROUNDS, seed: int = 0) -> LogBilinear:
    """Train on ``texts`` (text) in ``rounds``; ``part`` gives the round of each text, from 0."""
    model = LogBilinear.unigram(vocabulary.share, CONTEXT_WORDS + CONTEXT_ENDINGS, seed=seed)
    shapes = [w.shape for w in model.weights]
    for k in range(rounds):
        def train(batches: Iterator[pa.RecordBatch], model: LogBilinear = model) -> Iterator[pa.RecordBatch]:
            own, seen = LogBilinear(*(w.copy() for w in model.weights)), 0
            for batch in batches:
                for part in tokens(batch.column(0)):
                    if len(part.hashes):
                        word = vocabulary.find(part)[1]
                        own.train(*vocabulary.before(word, part.bounds), word, vocabulary.share, seed + seen)
                        seen += len(word)
            if seen:
                yield as_batch(own.weights, seen)

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0, 0
            for batch in batches:
                for r in batch.to_pylist():
                    total, seen = total + np.frombuffer(r["weights"], np.float32).astype(float) * r["n"], seen + r["n"]
            if seen:
                yield as_batch([total / seen], seen)

        trained = texts.where(part == k).select("text").mapInArrow(train, "weights binary, n long")
        tasks = trained.rdd.getNumPartitions()
        while tasks > AVERAGED:
            tasks = -(-tasks // AVERAGED)
            trained = trained.repartition(tasks).mapInArrow(average, "weights binary, n long")
        parts = trained.collect()
        if parts:
            mean = np.average([np.frombuffer(r["weights"], np.float32) for r in parts], axis=0, weights=[r["n"] for r in parts])
            cuts = np.cumsum([np.prod(s) for s in shapes])[:-1]
            model = LogBilinear(*(w.reshape(s) for w, s in zip(np.split(mean, cuts), shapes)))
    return model


def as_batch(weights: list[np.ndarray], n: int) -> pa.RecordBatch:
    packed = np.concatenate([w.ravel() for w in weights]).astype(np.float32).tobytes()
    return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([n], pa.int64())], ["weights", "n"])


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Learns from the rows where ``training`` holds.  ``score`` is the model's log10 probability of the whole
    text, its end included; ``base_score`` that of single words by their counts, each plus one.
    n_known counts tokens that training texts hold.  Null and empty texts are an end alone.  Repeated
    rows count, and are scored, each.  Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    learned = rows.where("training").select("text")
    count_tokens(learned).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("token long, n long, ending int").parquet(f"{folder}/counts")
    words = frequent_tokens(counts)
    model = fit_model(learned, words, F.pmod(F.xxhash64(F.lit(seed), F.coalesce("text", F.lit(""))), F.lit(ROUNDS)), seed=seed)

    model.totals    # computed here, once, and sent along
    within = np.log10(words.within)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, hashes, ending in tokens(batch.column(2)):
                n, word = words.find(Tokens(first, bounds, hashes, ending))
                known = n >= 0
                by_model = model.log_probabilities(*words.before(word, bounds), word) / np.log(10)
                by_count = np.where(known, np.log10(np.maximum(n, 0) + 1.0), 0)
                by_model = by_model + np.where(word >= words.own, by_count, 0) - within[word]
                here = [np.add.reduceat(x, bounds[:-1]) for x in (by_model, by_count, known.astype(np.int64))]
                rare = np.flatnonzero(~known)
                ends = np.searchsorted(rare, bounds).astype(np.int32)
                part = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(bounds)), pa.array(here[2]), pa.array(here[1]),
                     pa.array(here[0]), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))],
                    ["key", "training", "n_tokens", "n_known", "by_count", "by_model", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    (rows.mapInArrow(score, f"key {kind}, training boolean, n_tokens long, n_known long, by_count double, by_model double, "
                            "rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores"))
    scored = spark.read.parquet(f"{folder}/scores")
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_count")))
    total = float(np.log10(words.total + words.distinct + 1))
    more = F.coalesce("rare_count", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(words.total)).cast("long").alias("train_tokens"),
        (F.col("by_count") + more - F.col("n_tokens") * total).alias("base_score"), (F.col("by_model") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six folds of seven by document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
