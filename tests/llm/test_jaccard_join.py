"""Links between similar texts, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from gridsleuth.llm import jaccard_join as join


def plain_set(text) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked(a: frozenset, b: frozenset) -> bool:
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def made_up_texts(seed: int) -> list:
    """Families of edited texts around the limit, of all lengths; copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = " ".join(word() for _ in range(40))
    texts = ["", None, " \n ", "One two", "one TWO", "one two three", "a b c d e", "a b c d e f g h i", "a b c d e f g h"]
    for size in (8, 9, 12, 20, 24, 60, 70, 250, 270, 1100):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(7):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + size // 30)):
                    copy[rng.randrange(len(copy))] = word()
                copy += [word() for _ in range(rng.randrange(0, 1 + size // 8))]
                texts.append(" ".join(copy))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randrange(8, 20)))}" for _ in range(150)]
    texts += [rng.choice(texts[9:200]).upper() for _ in range(20)]
    return texts


def test_components_match_all_pairs(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, band string")
    sets = [plain_set(t) for t in texts]
    least = list(range(len(texts)))
    def find(i):
        while least[i] != i:
            i = least[i]
        return i
    edges = [(i, j) for i in range(len(texts)) for j in range(i) if linked(sets[i], sets[j])]
    for i, j in edges:
        a, b = sorted((find(i), find(j)))
        least[b] = a
    want = [(i, len(s), find(i)) for i, s in enumerate(sets)]
    assert len(edges) > 100
    assert sorted(map(tuple, join.similar_texts(docs).collect())) == want
    assert join.similar_texts(docs.limit(0)).count() == 0


def test_every_linked_pair_shares_a_key():
    texts = made_up_texts(2)
    sets = [plain_set(t) for t in texts]
    counts = np.random.default_rng(0).integers(0, 50, join.COUNTERS).astype(np.uint16)    # any order will do
    _, row, runs = next(join.shingles(pa.array(texts)))
    size, node = join.nodes_of(row, runs, len(texts))
    assert size.tolist() == [len(s) for s in sets]
    at, keys = join.sketch_keys(row, runs, size, counts, 80)
    held = [set() for _ in texts]
    for i, k in zip(at.tolist(), keys.tolist()):
        held[i].add(k)
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[i] == sets[j]:
                assert node[i] == node[j]
            elif linked(sets[i], sets[j]):
                assert held[i] & held[j]


def test_missing_and_repeated_keys(spark):
    text = "a b c d e f g h i j k l m n o p"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text + " q"), (None, "only here"), (3, None)], "doc_id long, text string")
    rows = {(r[0], r[1], r[2]) for r in join.similar_texts(docs).collect()}
    assert rows == {(None, 12, 7), (7, 12, 7), (7, 13, 7), (None, 1, None), (3, 0, 3)}


def test_sketches_are_no_further_apart_than_sets():
    texts = made_up_texts(3)
    sets = [plain_set(t) for t in texts]
    _, row, runs = next(join.shingles(pa.array(texts)))
    size = np.bincount(row, minlength=len(texts))
    sketches = join.bit_sketches(row, runs, size).to_pylist()
    rows = [(i, i, int(n), s) for i, (n, s) in enumerate(zip(size, sketches))]
    near = set(join.near_pairs(rows, rows, 80))
    wanted = {(i, j) for i in range(len(texts)) for j in range(len(texts)) if i != j and linked(sets[i], sets[j])}
    assert wanted <= near
    alike = [(i, j) for i, j in near if sets[i] and sets[j] and 0.8 <= len(sets[i]) / len(sets[j]) <= 1.25]
    assert len(alike) < 20 * len(wanted)
