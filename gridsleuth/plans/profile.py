"""Profiling jobs: table previews, class balance, coverage per supply point,
invalid keys, and the label joins used to pick what a model learns from.

Counts are grouped aggregates with map-side partial aggregation, so a supply
point holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parse as P
from ..operators.labels import CLASS_NAMES, NORMAL_CLASS, prepare_labels
from ..session import new_run_dir
from ..sources import tables as T
from .cleaning import KEY_SQL, LABELS_SQL


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def labels_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable labels (``supply_key, cluster``) of a delivery."""
    return prepare_labels(T.read_table(spark, data_dir, T.CLASSES))[0]


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each raw table's row count and its first ``n`` lines by line_no."""
    parts = []
    for t in T.ALL_TABLES:
        df = T.read_table(spark, data_dir, t, ["line_no", "supply_id"])
        head = df.orderBy("line_no").limit(n).withColumn("source", F.lit(t))
        head = head.withColumn("rank", F.row_number().over(
            Window.partitionBy("source").orderBy("line_no")).cast("int"))
        total = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(t))
        parts.append(head.join(total, "source").select("source", "n_rows", "rank", "line_no", "supply_id"))
    return _union(parts)


TABLE_PREVIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, (SELECT count(*) FROM {t}) AS n_rows,
        CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS rank, line_no, supply_id
        FROM (SELECT line_no, supply_id FROM {t} ORDER BY line_no LIMIT 5)""" for t in T.ALL_TABLES)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply points per class of the fixed class list, zero counts included."""
    classes = spark.createDataFrame(list(enumerate(CLASS_NAMES)), "cluster int, name string")
    counts = labels_of(spark, data_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (F.broadcast(classes).join(counts, "cluster", "left")
            .select("cluster", "name", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


CLASS_DISTRIBUTION_SQL = f"""
WITH c(cluster, name) AS (VALUES (0, 'Anomalia'), (1, 'Frode'), (2, 'Regolare')),
l AS ({LABELS_SQL})
SELECT c.cluster, c.name, CAST(count(l.supply_key) AS BIGINT) AS n
FROM c LEFT JOIN l ON c.cluster = l.cluster GROUP BY c.cluster, c.name
"""


def keyed_rows(spark: SparkSession, data_dir: str, tables=T.SOURCES) -> DataFrame:
    """``source, line_no, supply_key`` for every row with a valid key in ``tables``."""
    return _union([
        T.read_table(spark, data_dir, t, ["line_no", "supply_id"]).select(
            F.lit(t).alias("source"), "line_no", P.supply_key("supply_id").alias("supply_key"))
        .where(F.col("supply_key").isNotNull()) for t in tables])


def rows_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per supply point in each source table; spellings of one key count together."""
    return keyed_rows(spark, data_dir).groupBy("source", "supply_key").agg(
        F.count(F.lit(1)).alias("n_rows"))


ROWS_PER_ENTITY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, k AS supply_key, count(*) AS n_rows FROM
        (SELECT {KEY_SQL.format(c='supply_id')} AS k FROM {t}) WHERE k IS NOT NULL GROUP BY k"""
    for t in T.SOURCES)


def invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all six tables whose supply_id gives no valid key."""
    return _union([
        T.read_table(spark, data_dir, t, ["line_no", "supply_id"])
        .where(P.supply_key("supply_id").isNull())
        .select(F.lit(t).alias("source"), "line_no", "supply_id") for t in T.ALL_TABLES])


def quarantine_invalid_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the invalid-key rows as a quarantine table and return it."""
    out = (out_dir or new_run_dir(spark, "quarantine_invalid_ids")) + "/quarantine"
    invalid_ids(spark, data_dir).write.mode("errorifexists").partitionBy("source").parquet(out)
    return spark.read.parquet(out).select("source", "line_no", "supply_id")


QUARANTINE_INVALID_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, line_no, supply_id FROM {t} WHERE ({KEY_SQL.format(c='supply_id')}) IS NULL"
    for t in T.ALL_TABLES)


def keep_normal_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings rows of supply points labelled regular (semi join on the key)."""
    regular = labels_of(spark, data_dir).where(F.col("cluster") == NORMAL_CLASS).select("supply_key")
    r = T.read_table(spark, data_dir, T.READINGS, ["line_no", "supply_id"]).select(
        "line_no", P.supply_key("supply_id").alias("supply_key"))
    return r.join(regular, "supply_key", "left_semi").select("line_no", "supply_key")


KEEP_NORMAL_ENTITIES_SQL = f"""
SELECT line_no, supply_key FROM (
  SELECT line_no, {KEY_SQL.format(c='supply_id')} AS supply_key FROM meter_readings)
WHERE supply_key IN (SELECT supply_key FROM ({LABELS_SQL}) WHERE cluster = 2)
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supply point with readings, its reading count and its class (null if unlabelled)."""
    counts = (T.read_table(spark, data_dir, T.READINGS, ["supply_id"])
              .select(P.supply_key("supply_id").alias("supply_key"))
              .where(F.col("supply_key").isNotNull())
              .groupBy("supply_key").agg(F.count(F.lit(1)).alias("n_readings")))
    return counts.join(labels_of(spark, data_dir), "supply_key", "left").select(
        "supply_key", "n_readings", "cluster")


ATTACH_LABELS_SQL = f"""
WITH r AS (SELECT k AS supply_key, count(*) AS n_readings FROM
           (SELECT {KEY_SQL.format(c='supply_id')} AS k FROM meter_readings) WHERE k IS NOT NULL GROUP BY k)
SELECT r.supply_key, r.n_readings, l.cluster FROM r LEFT JOIN ({LABELS_SQL}) l USING (supply_key)
"""


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: rows with a valid key, distinct keys, keys with a usable label, the
    largest key's row count and its share of the rows (to spot a bulk or hot supply point)."""
    per_key = keyed_rows(spark, data_dir).groupBy("source", "supply_key").agg(F.count(F.lit(1)).alias("n"))
    labelled = labels_of(spark, data_dir).select("supply_key", F.lit(1).alias("_l"))
    j = per_key.join(labelled, "supply_key", "left")
    return j.groupBy("source").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
        F.count("_l").alias("n_labelled_keys"), F.max("n").alias("max_rows_per_key"),
    ).withColumn("top_key_share", F.col("max_rows_per_key") / F.col("n_rows"))


SOURCE_COVERAGE_SQL = f"""
WITH r AS ({ROWS_PER_ENTITY_SQL}), l AS ({LABELS_SQL})
SELECT source, sum(n_rows) AS n_rows, count(*) AS n_keys, count(l.supply_key) AS n_labelled_keys,
  max(n_rows) AS max_rows_per_key, max(n_rows) / sum(n_rows) AS top_key_share
FROM r LEFT JOIN l USING (supply_key) GROUP BY source
"""
