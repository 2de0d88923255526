"""The manifest against a plain tree of nested lists."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridsleuth.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for nodes in levels[:-1]:
        start = i // 16 * 16
        out.append((nodes[start:i], nodes[i + 1:start + 16]))
        i //= 16
    return out


@pytest.mark.parametrize("n", [1, 2, 16, 17, 255, 256, 257, 272, 273, 4095, 4096])
def test_places_follow_completion_order(n):
    levels, leaves = 0, [sha(str(i)) for i in range(n)]
    while 16 ** levels < n:
        levels += 1
    log, tree = manifest.append_log(leaves, levels), plain_levels(leaves)
    places = {(level, j): manifest.place(level, j, n, levels) for level, nodes in enumerate(tree) for j in range(len(nodes))}
    assert sorted(places.values()) == list(range(len(log)))
    assert all(log[p] == tree[level][j] for (level, j), p in places.items())


def encoded(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_proofs_match_a_plain_tree(spark):
    # made-up rows: one large source, a missing and an empty one, many small ones, repeated and missing keys
    rng = random.Random(2)
    sources = ["big"] * 700 + [None] * 30 + [""] * 3 + [f"s{i}" for i in range(40)] + ["é", "z"]
    rows = [(i, s, f"Text {i} " + "Ä" * (i % 3), 1) for i, s in enumerate(sources)]
    rows += [(5, "big", "Text 5 again", 1), (5, "big", "Text 5 again", 1), (None, "big", None, 1), (900, "big", "", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, part int")
    fields = [F.col("doc_id"), F.col("source"), F.col("text")]
    later = F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text"))
    got = manifest.prove_rows(docs, fields, [*fields[:2], later], levels=1).collect()

    groups = {}
    for i, s, t, _ in rows:
        found = t.upper() if t is not None and i is not None and i % 7 == 0 else t
        groups.setdefault(s, []).append((i is not None, i or 0, encoded(i, s, t), encoded(i, s, found), i))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_levels([r[2] for r in sorted(groups[s], key=lambda r: r[:3])]) for s in order}
    top = plain_levels([trees[s][-1][0] for s in order])
    root, want = top[-1][0], []
    for k, s in enumerate(order):
        for i, (_, _, leaf, found, key) in enumerate(sorted(groups[s], key=lambda r: r[:3])):
            path, node = siblings(trees[s], i) + siblings(top, k), found
            for before, after in path:
                node = sha("".join([*before, node, *after]))
            proof = sha("".join("".join(b + a) for b, a in path))
            want.append((key, leaf, trees[s][-1][0], root, proof, node, node == root))
    in_order = lambda r: tuple((v is not None, v or 0) if i == 0 else v for i, v in enumerate(r))
    assert sorted(map(tuple, got), key=in_order) == sorted(want, key=in_order)
    assert {r[6] for r in want} == {True, False}
    assert sorted(map(tuple, manifest.prove_rows(docs, fields, [*fields[:2], later]).collect()), key=in_order) == sorted(want, key=in_order)
    assert manifest.prove_rows(docs.limit(0), fields, fields).count() == 0
