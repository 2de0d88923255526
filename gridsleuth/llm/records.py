"""Token ids of documents as framed binary records, with an index for shuffled reads.

A shard file holds records one after another:

    length of the payload   4 bytes, unsigned little-endian
    masked CRC-32 of those  4 bytes
    payload                 document id (8 bytes, signed), then its token ids (2 or 4 bytes each)
    masked CRC-32 of it     4 bytes
    line feed               1 byte

A checksum is masked, as rotated right by 15 bits plus a constant, so that data which itself holds
checksums stays safe.  Shards are written by Spark's own file writer: failed and repeated tasks
leave no partial files, and any store that Spark writes to will do.  Beside the shards lies a Parquet
index, made by reading them back, with the place of every record and a checksum of its ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsleuth.session import new_run_dir

END_ID = 2
SHARD_CHARS = 24 << 20      # of text in one shard; readers hold one shard in memory
BOUND_CHARS = 24            # of a text that place rows of equal keys in shards
CACHED_PIECES = 450_000     # encoded pieces of text that a worker keeps, twice
ENCODED_AT_ONCE = 256
NO_ID = -(1 << 63)          # stands for a null document id
_MASK = 0xA282EAD8

#: Byte-level vocabularies write each byte as one visible character: those that are none in Latin-1
#: are written as the characters from 256 on.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(
    b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b))}

_BLANK = chr(BYTE_LETTERS[0x20])

_encoders: dict[str, PieceEncoder] = {}


def masked_crc(data: bytes) -> int:
    c = zlib.crc32(data)
    return (((c >> 15) | (c << 17)) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record, without the line feed that the file writer adds."""
    size = struct.pack("<I", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: bytes) -> Iterator[tuple[int, memoryview]]:
    """(offset, payload) of each record of a shard; damage raises ValueError."""
    view, at = memoryview(data), 0
    while at < len(view):
        size = view[at:at + 4]
        if len(size) < 4 or masked_crc(size) != int.from_bytes(view[at + 4:at + 8], "little"):
            raise ValueError(f"damaged record length at byte {at}")
        end = at + 8 + int.from_bytes(size, "little")
        payload = view[at + 8:end]
        if end + 5 > len(view) or masked_crc(payload) != int.from_bytes(view[end:end + 4], "little"):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at = end + 5


class PieceEncoder:
    """Byte-level BPE of whole texts through pieces that recur.

    A byte-level vocabulary never joins what a blank separates from a visible character before it,
    so a text may be cut there, and a plain word may be cut from the marks and the line after it.
    Each distinct piece is encoded once and kept as bytes.  Pieces not seen for long are forgotten.

    A piece is named by its text without the blank before it; if it has none, a blank follows its name.
    """

    _ODD_SPACE = re.compile(r"\s ")
    _WORD = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
    _MARKS = r"[!-&(-/:-@\[-`{-~]*"      # no apostrophe: it may belong to a word
    _PLAIN = re.compile(f"({_WORD})({_MARKS})(?:\n({_WORD})({_MARKS}))?( ?)")

    def __init__(self, path: str, most: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most = most
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def pieces(cls, text: str) -> list[str]:
        """The names of a text's pieces, in order."""
        first, *rest = text.split(" ")
        if first and not cls._ODD_SPACE.search(text):
            return [first + " ", *rest]
        out = [first]
        for part in rest:
            if out[-1] and not out[-1][-1].isspace():
                out.append(" " + part)
            else:
                out[-1] += " " + part
        return [p + " " for p in out]

    @staticmethod
    def _text(name: str) -> str:
        return name[:-1] if name.endswith(" ") else " " + name

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces that ``recent`` lacks; it gets those that may well come again."""
        recent, older, other, learned = self.recent, self.older, {}, {}
        for p in pieces:
            if p in learned:
                continue
            ids = older.get(p)
            if ids is None:
                plain = self._PLAIN.fullmatch(p)
                if plain is None:
                    other[p] = None
                    continue
                word, marks, next_word, next_marks, alone = plain.groups()
                ids = self._atom(word + alone)
                if marks:
                    ids += self._atom(marks + " ")
                if next_word:   # the end of a line and the next word hardly meet again
                    ids += self._atom("\n ") + self._atom(next_word + " ")
                    learned[p] = ids + self._atom(next_marks + " ") if next_marks else ids
                    continue
            recent[p] = learned[p] = ids
        texts = [self._text(p) for p in other]
        for i, p in enumerate(other):
            if i % ENCODED_AT_ONCE == 0:
                encoded = self.tokenizer.encode_batch(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)
            recent[p] = learned[p] = self._bytes(encoded[i % ENCODED_AT_ONCE].ids)
        return learned

    def _atom(self, name: str) -> bytes:
        """The ids of one plain word, of marks or of a line feed."""
        ids = self.recent.get(name) or self.older.get(name)
        if ids is None:
            text = self._text(name)
            if text.isascii() and text != "\n":
                written = text.replace(" ", _BLANK)
            else:
                written = text.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = self._bytes([t.id for t in self.tokenizer.model.tokenize(written)])
        self.recent[name] = ids
        return ids

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype.itemsize == 2 else 'I'}", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text, ``dtype`` each."""
        if len(self.recent) > self.most:
            self.recent, self.older = {}, self.recent
        pieces = self.pieces(text)
        found = list(map(self.recent.get, pieces))
        if None in found:
            learned = self._learn([p for p, ids in zip(pieces, found) if ids is None])
            found = [learned[p] if ids is None else ids for p, ids in zip(pieces, found)]
        return b"".join(found)


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def release_encoders() -> None:
    """Forget this worker's encoders and what they know."""
    _encoders.clear()


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                  end_id: int = END_ID) -> None:
    """Encode all texts and write them in ascending order of ``key``: ``folder``/shards, ``folder``/index.

    Null and empty texts become a record of the end id alone.  Rows that repeat a key are written
    each; a null key comes first and is kept as null.  Other columns are ignored.  An empty table
    gives no records.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // SHARD_CHARS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        end = np.array([end_id], dtype=enc.dtype).tobytes()
        for batch in batches:
            keys = [NO_ID if k is None else k for k in batch.column(0).to_pylist()]
            for i in range(0, len(keys), 200):
                texts = batch.column(1).slice(i, 200).to_pylist()
                framed = [frame(struct.pack("<q", k) + enc.encode(t) + end) for k, t in zip(keys[i:], texts)]
                yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])

    # rows that repeat a key spread by how their texts begin: bounds of ranges pass through the driver, whole texts must not
    ordered = (rows.repartitionByRange(shards, F.col("key"), F.substring("text", 1, BOUND_CHARS))
               .sortWithinPartitions("key", "text"))
    (ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("compression", "none").text(f"{folder}/shards"))
    width = encoder(tokenizer_path).dtype.itemsize
    read_records(spark, folder, width, checksums=True).write.parquet(f"{folder}/index")


def id_checksum(ids: memoryview, width: int) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.frombuffer(ids, dtype=f"<u{width}").astype("<u4"))


def read_records(spark: SparkSession, folder: str, width: int, checksums: bool = False) -> DataFrame:
    """All records of the shards: shard, position, key, offset, length, n_tokens, ids (binary, ``width`` bytes each).

    With ``checksums``, ``ids_crc32`` stands in place of the ids, which then stay in the task that reads them.
    """
    last, last_type = ("ids_crc32", pa.int64()) if checksums else ("ids", pa.binary())
    schema = ("shard int, position long, key long, offset long, length long, n_tokens long, "
              f"{last} {'long' if checksums else 'binary'}")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()      # a worker that wrote before needs their memory for the shards
        for batch in batches:
            for shard, content in zip(batch.column(0), batch.column(1)):
                found = []
                for position, (at, payload) in enumerate(unframe(content.as_py())):
                    key = int.from_bytes(payload[:8], "little", signed=True)
                    ids = payload[8:]
                    found.append((shard.as_py(), position, None if key == NO_ID else key, at, len(payload) + 12,
                                  len(ids) // width, id_checksum(ids, width) if checksums else bytes(ids)))
                    if len(found) == 2000:
                        yield as_batch(found)
                        found = []
                yield as_batch(found)

    types = [pa.int32(), *[pa.int64()] * 5, last_type]

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["shard", "position", "key", "offset", "length", "n_tokens", last])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/shards")
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content"))
    return files.mapInArrow(unpack, schema)


def token_starts(index: DataFrame) -> DataFrame:
    """Adds ``start``: the number of ids in all records before this one, over all shards."""
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (index.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(sizes, "shard").withColumn("start", F.col("start") + F.col("shard_start")).drop("shard_start"))


def encoded_corpus(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as records in a new shared folder and describe every record as read back from the shards."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-records")
    write_records(docs, folder, tokenizer_path)
    read = token_starts(spark.read.parquet(f"{folder}/index"))
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "shard", "offset", "length")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token records: where each starts, its number of ids and their checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encoded_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
