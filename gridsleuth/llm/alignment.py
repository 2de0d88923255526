"""How two tokenizers cut the same texts, and which of their tokens belong together.

Texts that many documents share are shuffled by their whole text and aligned once; what they add to the counts of
token pairs is weighted by their number of copies.  Both tokenizers start a new token where a blank follows a visible
character.  So a text is aligned piece by piece, and a piece that comes again is looked up.

Two tokens are linked where they end at the same byte.  Then one of them ends with the other, so a vocabulary allows
at most as many linked pairs as its tokens have bytes: the table of their counts is small for every corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsleuth.llm.records import BYTE_LETTERS
from gridsleuth.llm.words import slices, utf8
from gridsleuth.session import new_run_dir

CACHED_PIECES = 200_000     # aligned pieces that a worker keeps, twice
ALIGNED_BYTES = 1 << 20     # of texts whose new pieces are encoded together

_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_BYTES = {chr(c): b for b, c in BYTE_LETTERS.items()}

_aligners: dict[tuple[str, str], Aligner] = {}


class Aligner:
    """Aligns texts under a byte-level BPE (A) and a sentence-piece model with byte fallback (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True    # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.width = self.b.get_piece_size()
        special = self.a.get_added_tokens_decoder()
        self.a_table = [b"" if t in special else self._letters(self.a.id_to_token(t)) for t in range(self.a.get_vocab_size())]
        self.b_table = [bytes([int(p[3:5], 16)]) if self.b.is_byte(t) else p.replace("▁", " ").encode()
                        for t, p in enumerate(self.b.id_to_piece(list(range(self.width))))]
        self.blank = [self.b.piece_to_id("▁")]
        self.recent: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    @staticmethod
    def _letters(token: str) -> bytes:
        """The bytes of a token of A, which writes all but some bytes as their Latin-1 character."""
        return bytes(_BYTES.get(c, ord(c)) for c in token)

    def _match(self, piece: str, a: list[int], b: list[int]) -> tuple:
        """(A tokens, B tokens, groups, their text, linked pairs) of a piece; no A tokens if one doesn't keep it."""
        a_parts, b_parts = [self.a_table[t] for t in a], [self.b_table[t] for t in b]
        if not b"".join(a_parts) == b"".join(b_parts) == piece.encode():
            return 0, 0, 0, "", b""
        b_at = {end: k for k, end in enumerate(accumulate(map(len, b_parts)), 1)}
        groups, pairs, i, j = [], [], 0, 0
        for k, end in enumerate(accumulate(map(len, a_parts)), 1):
            if m := b_at.get(end):
                groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                pairs.append(a[k - 1] * self.width + b[m - 1])
                i, j = k, m
        return len(a), len(b), len(groups), ";".join(groups), struct.pack(f"<{len(pairs)}Q", *pairs)

    def _learn(self, pieces: list[str]) -> None:
        # B puts a blank before what it is given
        b = self.b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        a = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        for piece, x, y in zip(pieces, a, b):
            self.recent[piece] = self._match(piece, x.ids, (y or self.blank) if piece[0] == " " else y[1:])

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text (A tokens, B tokens, groups, digest of the groups, linked pairs), or None if a tokenizer
        doesn't keep it."""
        if len(self.recent) > CACHED_PIECES:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        fresh = {p for pieces in cut for p in pieces if p not in recent}
        recent.update({p: older[p] for p in fresh if p in older})
        if fresh := sorted(p for p in fresh if p not in older):
            self._learn(fresh)
        out = []
        for pieces in cut:
            n_a, n_b, n_groups, groups, pairs = zip(*map(recent.__getitem__, pieces)) if pieces else ((0,),) * 5
            out.append((sum(n_a), sum(n_b), sum(n_groups), hashlib.sha256(";".join(groups).encode()).hexdigest(),
                        b"".join(pairs)) if all(n_a) else None)
        return out


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """This worker's aligner for two tokenizer files."""
    paths = byte_path, piece_path
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def align_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Each of ``texts`` (digest, copies, text) aligned; ``pairs`` has the distinct linked pairs and ``times`` their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            for i, j in slices(utf8(batch.column(2))[1], ALIGNED_BYTES):
                part = batch.slice(i, j - i)
                found = both.align(part.column(2).to_pylist())
                links = [np.unique(np.frombuffer(f[4] if f else b"", "<u8"), return_counts=True) for f in found]
                counts = [pa.array([f[k] if f else 0 for f in found], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *counts, pa.array([f[3] if f else "" for f in found]),
                     pa.array([p.astype("<i8") for p, _ in links], pa.list_(pa.int64())),
                     pa.array([n.astype("<i4") for _, n in links], pa.list_(pa.int32()))],
                    ["digest", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return texts.select("digest", "copies", "text").mapInArrow(
        run, "digest string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, n, best): links of each pair over all copies, and whether no pair of its B token has more."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            copies, found, times = batch.columns
            weight = np.repeat(copies.to_numpy(), np.diff(found.offsets.to_numpy())) * times.flatten().to_numpy()
            pairs, at = np.unique(np.concatenate([pairs, found.flatten().to_numpy()]), return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, at, np.concatenate([sums, weight]))
            sums = total
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "n"])

    counts = aligned.select("copies", "pairs", "times").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % width))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: its ``key``, its numbers of A tokens, B tokens, groups and links, ``n_best`` links that are
    the most frequent of their B token (ties included), ``count_sum`` over the links of their pair's count in all of
    ``docs``, and ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no tokens: zeros and an empty
    digest.  Rows that repeat a text or a key are kept and counted each.  Other columns don't matter, whatever they are
    called.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = (rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
             .select(F.sha2("text", 256).alias("digest"), "copies", "text"))
    align_texts(texts, byte_path, piece_path).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")

    width = aligner(byte_path, piece_path).width
    counts = pair_counts(aligned, width).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast([c.to_numpy() for c in counts.columns])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for batch in batches:
            found, times = batch.column(5), batch.column(6).flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(pair, found.flatten().to_numpy())
            ends = found.offsets.to_numpy() - found.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (times, times * best[at], times * n[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, sums)],
                                             ["digest", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"])

    measured = (aligned.select("digest", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times").mapInArrow(
        measure, "digest string, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"))
    # rows without a text match nothing, each by a name of its own, so that they don't meet in one task
    name = F.when(F.col("text") != "", F.sha2("text", 256)).otherwise(F.concat(F.lit("-"), F.monotonically_increasing_id()))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return (rows.select("key", name.alias("digest")).join(measured, "digest", "left")
            .select(F.col("key").alias(key), *zero, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary of ``TOKENIZER_DIR`` cut every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
