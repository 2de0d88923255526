"""Deduplication, mixing, search, scoring and encoding, against plain versions over small rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsleuth.llm import language_model, mixing, near_duplicates, records, substrings, words
from gridsleuth.llm.components import connected_components
from gridsleuth.session import new_run_dir

# Texts below are made up for the tests.
VOCABULARY = [a + b for a in "ka lo mi ne ru sa te vo".split() for b in "ber din gor lum mat nis pel rok".split()]


def prose(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(VOCABULARY) for _ in range(n)]


def test_words_are_those_between_white_space():
    texts = ["a bc  def\tghijklmnop qrs", "", None, "a bc", "  é ñandu " + "z" * 600, "ghijklmnop qrs", "a\x0bb c"]
    names: dict[bytes, int] = {}
    for limit in (4, 1000):
        found = []
        for part in words.split_words(pa.array(texts), limit=limit):
            spans = [part.data[a:b].tobytes() for a, b in zip(part.start, part.end)]
            assert all(names.setdefault(s, int(h)) == int(h) for s, h in zip(spans, part.hashes))
            found += [spans[a:b] for a, b in zip(part.bounds, part.bounds[1:])]
        assert found == [(t or "").encode().split() for t in texts]
    assert len(set(names.values())) == len(names)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, source, rng.randrange(1, 40)) for i, source in enumerate(["a"] * 1500 + ["b"] * 300 + [None] * 200)]
    rows += [(5000, "a", 0), (3, "a", 7), (3, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int").withColumn("mix", F.lit(1))
    out = mixing.mix_sources(docs, F.col("size").cast("long")).select("doc_id", "source", "mix.*").collect()
    assert len(out) == len(rows)
    total = sum(r[2] for r in rows)
    sizes = collections.Counter()
    for _, source, size in rows:
        sizes[source] += size
    # weights 5, 2, 1; what b cannot fill at three times its size goes to the others
    targets, left, weights = {}, dict(zip(("a", "b", None), (5, 2, 1))), total
    while True:
        level = weights / sum(left.values())
        full = [s for s, w in left.items() if w * level > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 3 * sizes[s]
            weights -= targets[s]
            del left[s]
    targets |= {s: w * level for s, w in left.items()}
    taken = collections.Counter()
    for r in out:
        taken[r["source"]] += r["size"] * r["repeats"]
        assert r["target"] == pytest.approx(targets[r["source"]]) and 0 <= r["repeats"] <= 3
    assert sum(taken.values()) <= total
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    assert mixing.mix_sources(docs.limit(0), F.col("size").cast("long")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (5, 4), (4, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(20, 60)]} | {3: 3, 4: 4, 5: 4}


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "two words", "two words", None]
    for base in range(12):
        original = prose(150, base)
        for copy in range(10 if base else 60):
            changed = list(original)
            for at in rng.sample(range(150), rng.randrange(5)):
                changed[at] = "new" + str(rng.randrange(10 ** 6))
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [frozenset(zip(*[(t or "").split()[k:] for k in range(5)])) for t in texts]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_rows_without_a_key_are_told_apart(spark):
    first, second = " ".join(prose(60, 30)), " ".join(prose(60, 31))
    docs = spark.createDataFrame([(None, first), (None, second), (None, second), (4, first + " more")], "doc_id long, text string")
    assert sorted(r["text"] for r in near_duplicates.keep_one(docs).collect()) == sorted([first + " more", second])


def test_columns_of_any_name_pass_with_the_kept_row(spark):
    text = " ".join(prose(60, 30))
    docs = spark.createDataFrame([(1, text, "a", 5, 6), (2, text + " more", "b", 7, 8)], "doc_id long, text string, key string, node int, _node int")
    assert [tuple(r) for r in near_duplicates.keep_one(docs).collect()] == [(1, text, "a", 5, 6)]


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(6)
    elements = rng.integers(0, 1 << 62, 400).astype(np.uint64)
    rates = np.stack([rng.uniform(1, 3, 400), rng.uniform(1, 3, 400)])
    rates[0, 300:], rates[1, :100] = 0, 0
    trials, agree = 40, 0
    for t in range(trials):
        row, at = np.nonzero(rates)
        kept = near_duplicates.signatures(row, words.mix(elements[at] + np.uint64(t)), rates[row, at], 2)
        agree += (kept[0] == kept[1]).mean() / trials
    both = (rates > 0).all(axis=0)
    exact = sum(1 / np.maximum(rates[0] / rates[0, i], rates[1] / rates[1, i]).sum() for i in np.flatnonzero(both))
    assert agree == pytest.approx(exact, abs=0.04)


@pytest.mark.parametrize("bucket_runs", [2000, 2])
def test_passages_of_earlier_documents_go(spark, bucket_runs):
    passage, long = prose(70, 1), prose(3000, 2)
    texts = [prose(100, 3) + passage, passage + prose(60, 4), prose(20, 5) + passage[:49], long, long[500:] + passage, None, "",
             ["a"] * 200, ["a"] * 120, passage, prose(90, 6) + passage[5:] + prose(30, 7) + passage[:55]]
    rows = [(i, t if not isinstance(t, list) else " ".join(t)) for i, t in enumerate(texts)]
    rows += [(9, " ".join(passage)), (None, " ".join(passage))]
    first: dict[tuple, int] = {}
    for i, t in rows:
        w = (t or "").split()
        for at in range(len(w) - 49):
            if i is not None:
                first[tuple(w[at:at + 50])] = min(i, first.get(tuple(w[at:at + 50]), i))
    want = []
    for i, t in rows:
        w = (t or "").split()
        gone = {k for at in range(len(w) - 49) if i is not None and first[tuple(w[at:at + 50])] < i for k in range(at, at + 50)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), bucket_runs=bucket_runs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_model_is_normalised_and_better_than_counts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        w = ["the"]
        for _ in range(200):     # every word hints at the next one
            w.append(VOCABULARY[(VOCABULARY.index(w[-1]) + rng.randrange(1, 4)) % 64] if w[-1] in VOCABULARY else VOCABULARY[0])
        rows.append((i, " ".join(w)))
    rows += [(400, None), (401, ""), (402, "Never-seen WORDS the"), (402, "Never-seen WORDS the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = language_model.score_texts(docs, F.col("doc_id") < 250).collect()
    assert len(out) == len(rows)
    counts = collections.Counter(w for i, t in rows if i < 250 for w in [*t.lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    texts = dict(rows)
    for r in out:
        tokens = [*(texts[r["doc_id"]] or "").lower().split(), None]
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(t in counts for t in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in tokens))
    held_out = [r for r in out if 250 <= r["doc_id"] < 300]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)

    model = language_model.LogBilinear.unigram(np.full(30, 1 / 30), 30)
    every = np.arange(30)
    assert np.exp(model.log_probabilities(np.full(30, 3), np.full(30, 4), every)).sum() == pytest.approx(1, abs=1e-5)


def test_every_counted_word_has_a_place():
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{int(x)}{'abcdefg'[int(x) % 7]}" for x in rng.zipf(1.3, 3000) % 20_000) for _ in range(4)] + ["", None])
    part = next(language_model.tokens(texts))
    token, at, n = np.unique(part.hashes, return_index=True, return_counts=True)
    ending, inverse = np.unique(part.ending[at], return_inverse=True)
    endings = np.stack([ending, np.bincount(inverse), np.bincount(inverse, weights=n)], axis=1).astype(np.int64)
    known = language_model.Vocabulary(token, n, part.ending[at], endings)
    assert known.total == len(part.hashes) and known.distinct == len(token) > 1000
    assert known.context.max() < language_model.CONTEXT_WORDS + language_model.CONTEXT_ENDINGS
    model = language_model.LogBilinear.unigram(known.share, language_model.CONTEXT_WORDS + language_model.CONTEXT_ENDINGS)
    # all counted words, and one never seen in each class of endings, share the whole probability
    for far, near in ((0, 0), (3, 700), (999, 5)):
        classes = np.arange(len(known.share))
        by_class = np.exp(model.log_probabilities(np.full(len(classes), far), np.full(len(classes), near), classes))
        place = known.find(language_model.Tokens(0, np.array([0, len(token)]), token, part.ending[at]))[1]
        words = by_class[place] * np.where(place >= known.own, n + 1, 1) / known.within[place]
        assert words.sum() + (by_class / known.within)[known.own:].sum() == pytest.approx(1, abs=1e-4)
    # with only the most frequent words at hand, all others keep their classes
    some = n >= np.sort(n)[-400]
    fewer = language_model.Vocabulary(token[some], n[some], part.ending[at][some], endings)
    assert (fewer.find(part)[1] == known.find(part)[1]).all() and (fewer.within == known.within).all()


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(tokenizer_path):
    encoder, rng = records.PieceEncoder(tokenizer_path, most=50), random.Random(9)
    plain = Tokenizer.from_file(tokenizer_path)
    texts = ["", "  a  b", "it's we'll. no\nYes,ok  ", "<|endoftext|> x", "naïve ßa x​ y\x1c z", "größer. Über\nÉté, 12 3,4"]
    end = "<|endoftext|>"
    texts += [f"a {end} b", f"in{end}side", f"a\n{end}\nb", f"a  {end}  b", f"it{end}'s", f"{end}{end} {end}", f" {end}\n ", "<|endof text|>"]
    texts += ["".join(rng.choice([*" \n\t a,'", end]) for _ in range(12)) for _ in range(500)]
    texts += ["".join(rng.choice(" \n\t ab.é1'　\u0085,ßA\x1f") for _ in range(30)) for _ in range(500)]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids


def test_records_come_back_in_order(spark, tokenizer_path):
    rows = [(i * 7 % 50, " ".join(prose(i, i)), "x") for i in range(50)] + [(3, "again", "x"), (None, "no key", "x"), (60, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    folder = new_run_dir(spark, "records-test")
    records.write_records(docs, folder, tokenizer_path)
    encoder = records.encoder(tokenizer_path)
    read = records.token_starts(records.read_records(spark, folder, 2)).orderBy("start").collect()
    want = sorted(((i is not None, i or 0, t or "") for i, t, _ in rows))
    start = 0
    for r, (keyed, key, text) in zip(read, want, strict=True):
        ids = np.frombuffer(r["ids"], "<u2").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (r["key"], r["start"], r["n_tokens"]) == (key if keyed else None, start, len(ids))
        start += len(ids)
    # the index alone finds any record in its shard
    some = spark.read.parquet(f"{folder}/index").where("key = 21").first()
    shard = spark.read.format("binaryFile").load(f"{folder}/shards/part-{some['shard']:05d}-*").first()["content"]
    payload = next(records.unframe(shard[some["offset"]:some["offset"] + some["length"] + 1]))[1]
    assert int.from_bytes(payload[:8], "little") == 21
    ids = encoder.tokenizer.encode(next(t for i, t, _ in rows if i == 21), add_special_tokens=False).ids + [2]
    assert some["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    assert records.encoded_corpus(docs.limit(0), tokenizer_path).count() == 0


def test_damaged_records_are_noticed():
    data = bytearray(records.frame(b"payload") + b"\n")
    assert [bytes(p) for _, p in records.unframe(bytes(data))] == [b"payload"]
    data[10] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(records.unframe(bytes(data)))
    assert hashlib.md5(data).digest() != hashlib.md5(records.frame(b"payload")).digest()
