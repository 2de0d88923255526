"""Category encoders fitted on a whole table.

* ``SortedCodes``: code = 0-based rank of the exact text among the distinct
  texts in code-point order (the empty string is a value); null or unseen -> -1.
* ``FirstSeenCodes``: code = order of first appearance (smallest order value);
  null stays null, unseen -> -1.
* ``MultiHot``: split on commas without trimming; one 0/1 flag per word of the
  sorted vocabulary.

The distinct texts are numbered on the executors and kept as a table ``text, code``
in the shared folder, which the saved state names.  Encoding joins that table, and
Spark broadcasts it as long as it is small, so a vocabulary may be of any size.
Only ``MultiHot`` holds its words itself, since each row gets a flag for every one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, new_run_dir

# monotonically_increasing_id: the partition above these bits, the place in it below.
PLACE_BITS = 33


def write_codes(texts: DataFrame, order: list[str]) -> str:
    """Number the rows of ``texts`` (one per ``text``) from 0 in ``order``; returns the folder of ``text, code``.

    The texts are range-sorted over the cluster; a partition's first number is the sum
    of the sizes of those before it."""
    ordered = cut_lineage(texts.repartitionByRange(*order).sortWithinPartitions(*order)
                          .select("text", F.monotonically_increasing_id().alias("id")))
    part = F.shiftright("id", PLACE_BITS).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("id").bitwiseAND((1 << PLACE_BITS) - 1)
    path = new_run_dir(texts.sparkSession, "codes")
    (ordered.select("text", "id", part).join(F.broadcast(starts), "part")
     .select("text", (F.col("start") + place).cast("int").alias("code")).write.parquet(path))
    return path


@dataclass
class TextCodes:
    column: str
    path: str | None = None
    null_code: ClassVar[int | None] = None

    def encode(self, df: DataFrame, out: str | None = None) -> DataFrame:
        """``df`` with the code of its text in ``out`` (default: in place of the text)."""
        codes = df.sparkSession.read.schema("text string, code int").parquet(self.path).select(
            F.col("text").alias("_text"), F.col("code").alias("_code"))
        code = F.when(F.col(self.column).isNull(), F.lit(self.null_code)).otherwise(F.coalesce("_code", F.lit(-1)))
        return (df.join(codes, F.col(self.column) == F.col("_text"), "left")
                .withColumn(out or self.column, code.cast("int")).drop("_text", "_code"))

    def to_state(self) -> dict:
        return {"column": self.column, "codes": self.path}

    @classmethod
    def from_state(cls, s: dict):
        return cls(s["column"], s["codes"])


class SortedCodes(TextCodes):
    null_code = -1

    @classmethod
    def fit(cls, df: DataFrame, column: str):
        texts = df.select(F.col(column).alias("text")).where("text is not null").distinct()
        return cls(column, write_codes(texts, ["text"]))


class FirstSeenCodes(TextCodes):
    @classmethod
    def fit(cls, df: DataFrame, column: str, order: str = "line_no"):
        texts = (df.select(F.col(column).alias("text"), F.col(order).alias("first")).where("text is not null")
                 .groupBy("text").agg(F.min("first").alias("first")))
        return cls(column, write_codes(texts, ["first", "text"]))


def split_words(col) -> Column:
    """Comma-separated words, no trimming; trailing and empty entries kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ",", -1)


@dataclass
class MultiHot:
    column: str
    vocabulary: list = field(default_factory=list)

    @classmethod
    def fit(cls, df: DataFrame, column: str):
        words = df.select(F.explode(split_words(column)).alias("w")).distinct().collect()
        return cls(column, sorted(r["w"] for r in words))

    def flags(self, col=None) -> Column:
        """array<int>: 1 where the row's list holds the vocabulary word; unseen words ignored."""
        words = split_words(col or self.column)
        vocab = F.array(*[F.lit(w) for w in self.vocabulary]) if self.vocabulary \
            else F.array().cast("array<string>")
        return F.transform(vocab, lambda w: F.coalesce(F.array_contains(words, w), F.lit(False)).cast("int"))

    def to_state(self) -> dict:
        return {"column": self.column, "vocabulary": self.vocabulary}

    @classmethod
    def from_state(cls, s: dict):
        return cls(s["column"], list(s["vocabulary"]))
