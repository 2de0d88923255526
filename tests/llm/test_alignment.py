"""Two tokenizers aligned, against a plain version over whole texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest

from gridsleuth.llm import alignment

# Texts below are made up for the tests.
PARTS = ["a", "the", "Ab", "é", "ñandu", " ", "  ", "\n", "\t", "x\ny", "　", "123", ".", ",", "'s", "<|endoftext|>", "<s>", "<0x0A>",
         "▁", "漢", "😀", "\x1c", "\x85", "\x00", "ﬁ", "-", "("]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(both, text):
    """(A ids, B ids, their groups, links) of a whole text, or nothing if the bytes differ."""
    if not text:
        return [], [], [], []
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    a_parts, b_parts = [both.a_table[t] for t in a], [both.b_table[t] for t in b]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return [], [], [], []
    ends = [{sum(map(len, parts[:i + 1])): i for i in range(len(parts))} for parts in (a_parts, b_parts)]
    links = [(a[i], b[ends[1][e]]) for e, i in ends[0].items() if e in ends[1]]
    groups, i, j = [], 0, 0
    for e in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((a[i:ends[0][e] + 1], b[j:ends[1][e] + 1]))
        i, j = ends[0][e] + 1, ends[1][e] + 1
    return a, b, groups, links


def test_measures_match_whole_texts(spark, paths):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    texts += ["The same text stands in many rows."] * 60 + ["", None, " ", "word " * 3000, "x" * 3000]
    docs = spark.createDataFrame([(i % 450, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n_a int")
    got = alignment.align_tokenizers(docs, *paths)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    both = alignment.aligner(*paths)
    found = [plain(both, t) for t in texts]
    assert any(not f[0] for f, t in zip(found, texts) if t)     # some texts that a tokenizer doesn't keep
    counts = collections.Counter(link for f in found for link in f[3])
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for i, (a, b, groups, links) in enumerate(found):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want.append((i % 450, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                     sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_old_pieces_are_forgotten_not_lost(paths, monkeypatch):
    monkeypatch.setattr(alignment, "CACHED_PIECES", 5)
    both = alignment.Aligner(*paths)
    texts = [f"one two {i} three four{i % 3}" for i in range(40)]
    assert [both.align([t])[0][:3] for t in texts * 2] == [tuple(map(len, plain(both, t)[:3])) for t in texts * 2]
    assert len(both.recent) < 15
