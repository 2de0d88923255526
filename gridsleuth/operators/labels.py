"""Inspection classes: one integer class per supply point.

The class list is fixed -- the code of a class is its position below -- so a
code never depends on which classes happen to occur in a delivery.  Rows
without a key or with other class text, and keys whose valid rows disagree,
are quarantined instead of guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import supply_key

# Inspection class names, in code order: 0 anomaly, 1 fraud, 2 regular.
CLASS_NAMES = ("Anomalia", "Frode", "Regolare")
NORMAL_CLASS = 2


def class_code(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c == CLASS_NAMES[0], F.lit(0))
    for i, name in enumerate(CLASS_NAMES[1:], start=1):
        expr = expr.when(c == name, F.lit(i))
    return expr


def class_name(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    # Guard the null code explicitly: element_at must never see a null index.
    return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), c + 1))


def prepare_labels(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, quarantine).  labels: ``supply_key bigint, cluster int``, one row per key.

    quarantine: ``line_no, supply_id, cluster, reason`` for rows without a key,
    with unknown class text, or belonging to a key with conflicting classes.
    """
    rows = classes.select("line_no", "supply_id", "cluster",
                          supply_key("supply_id").alias("supply_key"),
                          class_code("cluster").alias("code"))
    valid = rows.where(F.col("supply_key").isNotNull() & F.col("code").isNotNull())
    per_key = valid.groupBy("supply_key").agg(F.min("code").alias("lo"), F.max("code").alias("hi"))
    labels = per_key.where(F.col("lo") == F.col("hi")).select(
        "supply_key", F.col("lo").cast("int").alias("cluster"))
    conflicts = per_key.where(F.col("lo") != F.col("hi")).select("supply_key")
    bad = rows.where(F.col("supply_key").isNull() | F.col("code").isNull()).select(
        "line_no", "supply_id", "cluster",
        F.when(F.col("supply_key").isNull(), F.lit("invalid supply_id"))
        .otherwise(F.lit("unknown class")).alias("reason"))
    conflicted = valid.join(conflicts, "supply_key", "left_semi").select(
        "line_no", "supply_id", "cluster", F.lit("conflicting classes").alias("reason"))
    return labels, bad.unionByName(conflicted)


def binarize(cluster: Column, normal: int = NORMAL_CLASS) -> Column:
    """1 for any class but the normal one, 0 for normal."""
    return (cluster != F.lit(normal)).cast("int")
