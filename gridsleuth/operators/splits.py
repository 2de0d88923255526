"""Seeded, stratified splits, folds and class weights with exact quotas.

Keys are ordered inside each stratum by a seeded 64-bit hash of
(seed, purpose, key).  The rank in that order is computed without a window
over a whole stratum (one class may hold 90% of the keys): keys are counted
per (stratum, hash bucket), bucket offsets are summed on that small table,
and rows are ranked only inside their bucket.  The result does not depend on
partitioning or on reruns.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

HASH_BITS = 12                   # 4096 buckets per stratum


def hashed_rank(df: DataFrame, strata: list[str], key: str, seed: int, purpose: str,
                out: str = "rank") -> DataFrame:
    """Add ``out``: 0-based position of the row inside its stratum in seeded hash order."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), F.col(key))
    d = df.withColumns({"_h": h, "_hb": F.shiftrightunsigned(h, 64 - HASH_BITS)})
    counts = d.groupBy(*strata, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.collect()
    offsets, acc = [], {}
    for r in sorted(rows, key=lambda r: (tuple((v is None, v) for v in r[:len(strata)]), r["_hb"])):
        s = tuple(r[:len(strata)])
        offsets.append((*s, r["_hb"], acc.get(s, 0)))
        acc[s] = acc.get(s, 0) + r["_n"]
    schema = counts.select(*strata, "_hb", F.lit(0).cast("long").alias("_off")).schema
    off = df.sparkSession.createDataFrame(offsets, schema)
    w = Window.partitionBy(*strata, "_hb").orderBy("_h", key)
    return (d.join(off, [*strata, "_hb"])
            .withColumn(out, (F.col("_off") + F.row_number().over(w) - 1).cast("long"))
            .drop("_h", "_hb", "_off"))


def largest_remainder_quotas(sizes: dict, share) -> dict:
    """Per-stratum quotas summing to ceil(share * n): floors, then one more for the largest
    fractional remainders (ties to the smaller stratum value)."""
    share = Fraction(str(share))
    n = sum(sizes.values())
    total = math.ceil(share * n)
    exact = {s: share * c for s, c in sizes.items()}
    q = {s: math.floor(v) for s, v in exact.items()}
    left = total - sum(q.values())
    for s in sorted(exact, key=lambda s: (-(exact[s] - q[s]), s))[:max(left, 0)]:
        q[s] += 1
    return q


def class_sizes(df: DataFrame, label: str = "cluster") -> dict:
    """Keys per class (one small row per class reaches the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _can_stratify(sizes: dict) -> bool:
    return bool(sizes) and min(sizes.values()) >= 2


def quota_split(df: DataFrame, share, seed: int, purpose: str, stratify: bool,
                key: str = "supply_key", label: str = "cluster", sizes: dict | None = None) -> DataFrame:
    """Add boolean ``_picked``: the first quota keys of each stratum in seeded hash order.

    ``sizes`` are the class sizes of ``df`` when the caller already has them."""
    d = df.withColumn("_stratum", F.col(label) if stratify else F.lit(0))
    if sizes is None:
        sizes = class_sizes(df, label)
    if not stratify:
        sizes = {0: sum(sizes.values())}
    quotas = largest_remainder_quotas(sizes, share)
    ranked = hashed_rank(d, ["_stratum"], key, seed, purpose)
    qmap = F.create_map(*[x for s, v in quotas.items() for x in (F.lit(s), F.lit(v))]) if quotas \
        else F.create_map().cast("map<int,int>")
    return ranked.withColumn("_picked", F.col("rank") < F.element_at(qmap, F.col("_stratum"))) \
        .drop("rank", "_stratum")


def stratified_holdout(labels: DataFrame, seed: int = 42, test_share=0.4,
                       key: str = "supply_key", label: str = "cluster") -> DataFrame:
    """``key, label, split`` with split 'train' or 'test'; test has ceil(share * n) keys."""
    # The labels are read by several small jobs below; materialise them once.
    labels = cut_lineage(labels.select(key, label))
    sizes = class_sizes(labels, label)
    s = quota_split(labels, test_share, seed, "holdout", _can_stratify(sizes), key, label, sizes)
    return s.select(key, label, F.when(F.col("_picked"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def train_val_test(labels: DataFrame, seed: int = 42, holdout_share=0.4, test_share=0.33,
                   key: str = "supply_key", label: str = "cluster") -> DataFrame:
    """``key, label, split`` in 'train', 'val', 'test': hold out ceil(0.4 n), then ceil(0.33 h)
    of the held-out keys are test.  A split is unstratified when a class of its input has
    fewer than 2 keys, and so is every split after it."""
    # The labels and the held-out part are each read by several small jobs; materialise them once.
    labels = cut_lineage(labels.select(key, label))
    sizes1 = class_sizes(labels, label)
    strat1 = _can_stratify(sizes1)
    first = cut_lineage(quota_split(labels, holdout_share, seed, "holdout", strat1, key, label, sizes1))
    held = first.where(F.col("_picked")).drop("_picked")
    sizes2 = class_sizes(held, label)
    strat2 = strat1 and _can_stratify(sizes2)
    second = quota_split(held, test_share, seed, "test", strat2, key, label, sizes2)
    train = first.where(~F.col("_picked")).select(key, label, F.lit("train").alias("split"))
    rest = second.select(key, label, F.when(F.col("_picked"), F.lit("test")).otherwise(F.lit("val")).alias("split"))
    return train.unionByName(rest)


def stratified_kfold(train: DataFrame, k: int = 4, seed: int = 42,
                     key: str = "supply_key", label: str = "cluster") -> DataFrame:
    """``key, label, fold``: each class is dealt round-robin over the folds in seeded hash
    order, starting where the previous class stopped, so fold sizes differ by at most one."""
    sizes = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    start, acc = {}, 0
    for c in sorted(sizes):
        start[c] = acc % k
        acc += sizes[c]
    smap = F.create_map(*[x for c, v in start.items() for x in (F.lit(c), F.lit(v))])
    ranked = hashed_rank(train, [label], key, seed, "kfold")
    return ranked.select(key, label, F.pmod(F.col("rank") + F.element_at(smap, F.col(label)),
                                            F.lit(k)).cast("int").alias("fold"))


def balanced_weights(df: DataFrame, k: int, fold: str = "fold", label: str = "cluster") -> DataFrame:
    """``fold, cluster, n_c, weight``: for each fold f, weights ``n / (K * n_c)`` from the
    training rows of f (rows in another fold); K counts the classes present there."""
    per = df.groupBy(fold, label).agg(F.count(F.lit(1)).alias("_nf"))
    totals = per.groupBy(label).agg(F.sum("_nf").alias("_tot"))
    grid = totals.select(label, "_tot", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias(fold))
    train = (grid.join(per, [fold, label], "left")
             .select(fold, label, (F.col("_tot") - F.coalesce("_nf", F.lit(0))).alias("n_c"))
             .where(F.col("n_c") > 0))
    w = Window.partitionBy(fold)
    return train.select(fold, F.col(label).alias("cluster"), F.col("n_c").cast("long").alias("n_c"),
                        (F.sum("n_c").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_c"))).alias("weight"))
