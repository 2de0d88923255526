"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Every row is a leaf.  The leaves of a group stand in the order of their keys; while more than one node is
left, every FAN consecutive ones (fewer at the end) become the digest of their digests.  The last node of a
group is its subroot, and the subroots become the root in the same way, in the order of their groups.

A tree is built in aligned parts of FAN ** LEVELS nodes.  The builder of a part appends each node to a log as soon
as it is complete, children before their parent.  So the place of any node follows from the sizes of the
subtrees before it, and a proof reads the siblings it needs from their places.  The last nodes of all parts
are the leaves of the next tier, until one part holds all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsleuth.session import new_run_dir

FAN = 16
LEVELS = 3                  # of a tree that one builder makes
HEX = 64                    # characters of a digest

_PATH = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """The digest of a row: of each field's UTF-8 length, a colon and the field; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The digests of a subtree of ``levels`` above its leaves, each when it is complete; its root is last."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        level = 0
        log.append(node)
        runs[0].append(node)
        while level < levels and (len(runs[level]) == FAN or i == len(leaves)):
            node = digest("".join(runs[level]))
            runs[level].clear()
            log.append(node)
            level += 1
            runs[level].append(node)
    return log


def place(level: int, number: int, leaves: int, levels: int) -> int:
    """Where the log of a subtree has the node of that ``number`` in its level."""
    end = min((number + 1) * FAN ** level, leaves)
    inside_or_before = sum(-(-end // FAN ** m) for m in range(level + 1))
    higher_before = sum(number // FAN ** (m - level) for m in range(level + 1, levels + 1))
    return inside_or_before + higher_before - 1


def paths(log: list[str], leaves: int, levels: int) -> Iterator[list[dict[str, str]]]:
    """For each leaf of a logged subtree, the siblings before and after it and after all that holds it."""
    runs = []
    for level in range(levels):
        nodes = [log[place(level, j, leaves, levels)] for j in range(-(-leaves // FAN ** level))]
        runs.append(["".join(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)])
    for i in range(leaves):
        path = []
        for level, texts in enumerate(runs):
            run, own = divmod(i // FAN ** level, FAN)
            path.append({"before": texts[run][:HEX * own], "after": texts[run][HEX * (own + 1):]})
        yield path


def fold(node: str, path: list[dict[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in path:
        node = digest(step["before"] + node + step["after"])
    return node


class _Trees:
    """Trees over ``nodes`` (tree, at, n, node and others): ``at`` counts a tree's n nodes from 0."""

    def __init__(self, nodes: DataFrame, most_levels: int, stage):
        def build(part: pa.Table) -> pa.Table:
            part = part.sort_by("at")
            n, levels = part["n"][0].as_py(), 0
            while levels < most_levels and FAN ** levels < n:
                levels += 1
            log = append_log(part["node"].to_pylist(), levels)
            return pa.table({"tree": part["tree"][:1], "part": part["part"][:1], "n": part["n"][:1],
                             "levels": pa.array([levels], pa.int32()), "log": pa.array([log], pa.list_(pa.string()))})

        self.tiers, span = [], FAN ** most_levels
        while True:
            nodes = nodes.withColumn("part", F.floor(F.col("at") / span))
            log = stage(nodes.select("tree", "part", "at", "n", "node").groupBy("tree", "part")
                        .applyInArrow(build, "tree string, part long, n long, levels int, log array<string>"))
            self.tiers.append((nodes, log))
            if not log.agg(F.max("part")).first()[0]:
                break
            nodes = log.select("tree", F.col("part").alias("at"), F.ceil(F.col("n") / span).alias("n"),
                               F.element_at("log", -1).alias("node"))

    def roots(self) -> DataFrame:
        return self.tiers[-1][1].select("tree", F.element_at("log", -1).alias("node"))

    def above_leaves(self, above: DataFrame) -> DataFrame:
        """The logs of the lowest tier with the ``path`` from each part up, given ``above`` (tree, path) the roots."""
        above = above.withColumn("part", F.lit(0).cast("long"))
        for nodes, log in self.tiers[:0:-1]:
            held = nodes.select("tree", "part", "at").groupBy("tree", "part")
            above = held.cogroup(log.join(above, ["tree", "part"]).groupBy("tree", "part")).applyInArrow(
                self._extend, f"tree string, part long, path {_PATH}")
        return self.tiers[0][1].join(above, ["tree", "part"])

    @staticmethod
    def _extend(nodes: pa.Table, part: pa.Table) -> pa.Table:
        above, nodes = part["path"][0].as_py(), nodes.sort_by("at")
        found = paths(part["log"][0].as_py(), len(nodes), part["levels"][0].as_py())
        return pa.table({"tree": nodes["tree"], "part": nodes["at"],
                         "path": pa.array([p + above for p in found], part.schema.field("path").type)})


def numbered(rows: DataFrame, stage) -> DataFrame:
    """``rows`` (tree, key, node, ...) with ``at``, their number in the tree by key and node, and ``n``, its size.

    The sort splits trees of any size; only the counts of its parts are added up.
    """
    order = ["tree", "key", "node"]
    rows = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.spark_partition_id()))
    parts = rows.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "task", F.sum("size").over(tree).alias("n"),
                         (F.sum("size").over(tree.orderBy("task")) - F.col("size") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def prove_rows(docs: DataFrame, fields: list[Column], found: list[Column], key: str = "doc_id",
               group: str = "source", levels: int = LEVELS) -> DataFrame:
    """Builds the manifest of ``docs`` from their ``fields`` and checks the fields as ``found`` later against it.

    Returns for each row: ``key``, ``leaf``, ``subroot`` of its group, ``root``, ``proof_sha256`` (digest of all
    siblings on the way to the root, left to right), ``folded_root`` (what the found fields and the siblings lead to)
    and ``verified``, whether that is the root.

    Null fields have a digest of their own, unlike empty ones.  A null group comes first and a null key is the least.
    Rows that share a key are a leaf each, ordered by digest, so equal rows may stand for each other.  Other columns
    don't matter, whatever they are called.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "manifest")
    names = iter(range(1 << 30))

    def stage(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{next(names)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    # a leading sign keeps null apart from the empty text, and first
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = stage(docs.select(tree.alias("tree"), F.col(key).alias("key"), row_digest(*fields).alias("node"),
                               row_digest(*found).alias("found")))
    groups = _Trees(numbered(leaves, stage), levels, stage)
    subroots = stage(groups.roots())
    whole = _Trees(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), stage), levels, stage)
    root = whole.roots().first()

    start = spark.createDataFrame([("", [])], f"tree string, path {_PATH}")
    top_nodes = whole.tiers[0][0].select("tree", "part", "at", "key", "node")
    above = top_nodes.groupBy("tree", "part").cogroup(whole.above_leaves(start).groupBy("tree", "part")).applyInArrow(
        _group_paths, f"tree string, subroot string, path {_PATH}")
    above = stage(above)
    parts = groups.above_leaves(above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    key_type = docs.select(key).schema[0].dataType.simpleString()
    proofs = (groups.tiers[0][0].groupBy("tree", "part").cogroup(parts.groupBy("tree", "part")).applyInArrow(
        _leaf_proofs, f"key {key_type}, leaf string, subroot string, proof_sha256 string, folded_root string"))
    root = F.lit(root["node"] if root else None).cast("string")
    return proofs.select(F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))


def _group_paths(nodes: pa.Table, part: pa.Table) -> pa.Table:
    above, nodes = part["path"][0].as_py(), nodes.sort_by("at")
    found = paths(part["log"][0].as_py(), len(nodes), part["levels"][0].as_py())
    return pa.table({"tree": nodes["key"], "subroot": nodes["node"],
                     "path": pa.array([p + above for p in found], part.schema.field("path").type)})


def _leaf_proofs(rows: pa.Table, part: pa.Table) -> pa.Table:
    above, rows = part["path"][0].as_py(), rows.sort_by("at")
    proofs, folded = [], []
    for path, leaf in zip(paths(part["log"][0].as_py(), len(rows), part["levels"][0].as_py()), rows["found"].to_pylist()):
        path += above
        proofs.append(digest("".join(s["before"] + s["after"] for s in path)))
        folded.append(fold(leaf, path))
    subroot = part["subroot"][0].as_py()
    return pa.table({"key": rows["key"], "leaf": rows["node"], "subroot": pa.array([subroot] * len(rows), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})
