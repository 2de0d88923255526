"""Fixed-length sequences per supply point, and the mean-profile reconstruction.

* ``first_rows``: each key's first ``n`` rows in a total order.  A key holding
  a large share of the table never lands in one task whole: up to a limit of
  ``n``, Spark keeps at most ``n`` rows of a key in every task before it moves
  them.  Above it, rows are first ranked inside (key, salt) groups, keeping at
  most ``n`` per group, and then per key among ``salt_buckets * n`` candidates.
  Where the large keys are known (``large_keys``), only their rows are sorted
  for that; all others are moved as they are and sorted once.
* ``sequences``: one ``n x F`` matrix per key, zero rows padded at the end.
* ``MeanProfile``: reconstructs every sequence as the per-cell mean of the
  sequences of normal keys (padding included).  Its error per key is computed
  from the step rows joined to the profile (at most ``L`` rows, broadcast) plus
  a suffix sum for the padded tail, without building the matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_CAP = 1000
SALT_BUCKETS = 64
#: Up to this n, Spark drops rows ranked after n before the shuffle.
GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
#: Keys with no more rows are never large.
SMALL_KEY_ROWS = 1000


def sequence_length(steps: DataFrame, normal_keys: DataFrame, key: str = "supply_key",
                    cap: int = DEFAULT_CAP) -> DataFrame:
    """One row ``n_keys, n_rows, L``: L = min(floor(rows / keys), cap) over normal keys with rows."""
    # count first: a key with a large share of the rows is one row before anything is joined
    per_key = steps.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(normal_keys, key, "left_semi")
    return per_key.agg(F.count(F.lit(1)).alias("n_keys"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows")).select(
        "n_keys", "n_rows",
        F.when(F.col("n_keys") == 0, F.lit(0))
        .otherwise(F.least(F.floor(F.col("n_rows") / F.col("n_keys")), F.lit(cap))).cast("int").alias("L"))


def large_keys(df: DataFrame, n: int, key: str = "supply_key") -> DataFrame:
    """The keys with so many rows that most of them should be dropped before the first ``n`` are moved."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max(2 * n, SMALL_KEY_ROWS)).select(key)


def first_rows(df: DataFrame, n: int, key: str = "supply_key", order=("line_no",),
               salt_buckets: int = SALT_BUCKETS, large: DataFrame | None = None) -> DataFrame:
    """Rows whose 1-based position ``pos`` in ``order`` within their key is at most ``n``.

    ``order`` must be total within a key (end it with a unique column).  With the ``large`` keys given, ``df`` is read
    twice, so it should be stored."""
    if n <= 0:
        return df.withColumn("pos", F.lit(None).cast("int")).where(F.lit(False))
    if large is not None:
        few = F.broadcast(large)
        limited = first_rows(df.join(few, key, "left_semi"), n, key, order, salt_buckets).drop("pos")
        # moved before they are ranked, or Spark would sort all rows for its limit first
        df = df.join(few, key, "left_anti").unionByName(limited).repartition(key)
    ordering = [F.col(c).asc_nulls_last() for c in order]
    if large is None and n > int(df.sparkSession.conf.get(GROUP_LIMIT_CONF)):
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salt_buckets)))
        local = Window.partitionBy(key, "_salt").orderBy(*ordering)
        df = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_salt", "_r")
    # the plain rank is filtered: Spark finds no limit behind a cast
    per_key = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("pos", F.row_number().over(per_key)).where(F.col("pos") <= n)


def sequences(steps: DataFrame, L: int, width: int, key: str = "supply_key", x: str = "x") -> DataFrame:
    """``key, n_steps, sequence``: the step vectors in ``pos`` order, zero-padded to ``L`` rows."""
    zeros = F.array(*[F.lit(0.0)] * width)
    agg = steps.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", x))).alias("_s"))
    return agg.select(
        key, F.size("_s").cast("int").alias("n_steps"),
        F.concat(F.transform("_s", lambda s: s[x]),
                 F.array_repeat(zeros, F.lit(L) - F.size("_s"))).alias("sequence"))


@dataclass
class MeanProfile:
    """Per-position mean step vector of normal keys' zero-padded sequences."""
    L: int
    width: int
    profile: list  # L rows of ``width`` means

    @classmethod
    def fit(cls, steps: DataFrame, normal_keys: DataFrame, L: int, width: int,
            key: str = "supply_key", x: str = "x") -> "MeanProfile":
        normal = steps.join(normal_keys, key, "left_semi")
        n_keys = normal.select(key).distinct().count()
        sums = (normal.groupBy("pos").agg(*[F.sum(F.col(x)[i]).alias(f"s{i}") for i in range(width)])
                .collect())  # at most L rows
        prof = [[0.0] * width for _ in range(L)]
        for r in sums:
            if r["pos"] is not None and 1 <= r["pos"] <= L:
                prof[r["pos"] - 1] = [(r[f"s{i}"] or 0.0) / n_keys for i in range(width)]
        return cls(L, width, prof)

    def _profile_df(self, spark: SparkSession) -> DataFrame:
        rows = [(p + 1, [float(v) for v in vec]) for p, vec in enumerate(self.profile)]
        return spark.createDataFrame(rows, "pos int, _m array<double>")

    def _tail_df(self, spark: SparkSession) -> DataFrame:
        """``n_steps -> sum of |m| over positions after n_steps`` (the padded tail)."""
        absum = [sum(abs(v) for v in vec) for vec in self.profile]
        tail, acc = [0.0] * (self.L + 1), 0.0
        for k in range(self.L - 1, -1, -1):
            acc += absum[k]
            tail[k] = acc
        return spark.createDataFrame([(k, float(t)) for k, t in enumerate(tail)], "n_steps int, tail double")

    def errors(self, steps: DataFrame, key: str = "supply_key", x: str = "x") -> DataFrame:
        """``key, n_steps, rec_error``: mean |x - m| over all L x width cells, padding included."""
        spark = steps.sparkSession
        j = steps.join(F.broadcast(self._profile_df(spark)), "pos", "left")
        diff = F.aggregate(F.zip_with(x, "_m", lambda a, b: F.abs(a - F.coalesce(b, F.lit(0.0)))),
                           F.lit(0.0), lambda acc, v: acc + v)
        per_key = j.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_steps"),
                                     F.sum(diff).alias("_body"))
        cells = float(self.L * self.width) if self.L else float("nan")
        return (per_key.join(F.broadcast(self._tail_df(spark)), "n_steps", "left")
                .select(key, "n_steps", ((F.col("_body") + F.col("tail")) / F.lit(cells)).alias("rec_error")))

    def to_state(self) -> dict:
        return {"L": self.L, "width": self.width, "profile": self.profile}

    @classmethod
    def from_state(cls, s: dict) -> "MeanProfile":
        return cls(int(s["L"]), int(s["width"]), [list(v) for v in s["profile"]])
