"""Filters and labels of texts: languages, benchmark items, licenses, quality."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsleuth.llm import decontamination, langid, licenses, quality

# Texts below are made up for the tests.
WORDS = {
    "en": "the and of that with from this have were been which their there would when".split(),
    "de": "und der die nicht sich auch werden durch zwischen über größer jedoch immer noch".split(),
    "fr": "les des une dans pour qui sur est avec été même leur après était plusieurs".split(),
}


def prose(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, prose(lang, 40, i), lang) for i, lang in enumerate(list(WORDS) * 20)]
    return langid.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_are_told_apart(spark, languages):
    rows = [(1000 + i, prose(lang, 30, 1000 + i), lang) for i, lang in enumerate(list(WORDS) * 10)]
    out = langid.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), languages).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 < r["lang_score"] <= 1 for r in out)


def test_texts_without_letters_have_no_language(spark, languages):
    rows = [(1, None, "x"), (2, "", "y"), (3, "12 34 !?", None), (4, prose("de", 20_000, 1), "z"), (4, prose("de", 5, 2), "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    out = [(r["doc_id"], r["lang_pred"]) for r in langid.identify(docs, languages).collect()]
    assert out == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")]
    assert langid.identify(docs.limit(0), languages).count() == 0


def test_without_known_languages_all_are_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert langid.identify(docs, langid.fit_languages(docs)).first()["lang_pred"] == "und"


@pytest.mark.parametrize("n", [2, 4, 5, 12, 40])
def test_codewords_are_apart(n):
    book = langid.codewords(n)
    assert len({tuple(r) for r in book}) == n
    assert all(len(set(column)) == 2 for column in book.T)


def test_leaks_are_found_with_edits(spark):
    item = "seven grey herons crossed the frozen river at noon while the miller counted his empty sacks"
    edited = item.replace("frozen", "frosen").replace("empty", "emty")
    far = item.replace("grey herons", "old black cats").replace("frozen river", "market square")
    docs = spark.createDataFrame(
        [(1, f"before {item.upper()} after", 0), (2, f"x {edited} y", 0), (3, far, 0), (4, None, 0), (5, "", 0),
         (6, item[:50], 0), (7, "word " * 30_000 + item.replace(" ", "\n ") + " word" * 10, 0)],
        "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "short"), (9, item)], "item_id long, text string")
    found = {r["doc_id"]: [(x["item_id"], x["edits"]) for x in r["leaks"]]
             for r in decontamination.mark_leaks(docs, benchmark).collect()}
    assert found == {1: [(9, 0)], 2: [(9, 2)], 3: [], 4: [], 5: [], 6: [], 7: [(9, 0)]}
    none = decontamination.mark_leaks(docs, benchmark.limit(0)).collect()
    assert len(none) == 7 and not any(r["leaks"] for r in none)


def test_short_questions_are_found_inside_sentences(spark):
    texts = ["intro. They ask: what is  7 x 8? Often.", "what is 7 x 9?", "She wondered who wrot the iliad, and when", "Yes", "yes or no", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is 7 x 8?"), (2, " "), (3, "who wrote the Iliad, and when"), (4, "yes")], "item_id long, text string")
    found = {r["doc_id"]: [(x["item_id"], x["edits"]) for x in r["leaks"]] for r in decontamination.mark_leaks(docs, benchmark).collect()}
    assert found == {0: [(1, 0)], 1: [], 2: [(3, 1)], 3: [(4, 0)], 4: [], 5: []}


def test_repeated_characters_take_no_time():
    rule = "-" * 40
    items = [(i, f"question {i} {rule} {prose('en', 12, i)}") for i in range(20)] + [(50, rule + "+"), (51, "| --- " * 30 + "| x y z")]
    index = decontamination.index_items(items)
    begun = time.process_time()
    assert decontamination.find_items(b"-" * 100_000, index) == [(50, 0, 1)]
    assert time.process_time() - begun < 1
    table = "| --- " * 2000
    found = decontamination.find_items(f"{table} {items[7][1].replace('question', 'questoin')} {table}| x y z".encode(), index)
    assert {i for i, _, _ in found} == {7, 50, 51}


def test_items_agree_with_all_cells():
    rng = random.Random(8)
    for trial in range(60):
        letters = "ab " if trial % 2 else "abcdefghijkl "       # few letters: many repeated runs
        item = "x" + "".join(rng.choice(letters) for _ in range(rng.randrange(14, 90))).replace("  ", " a") + "x"
        text = list(item)
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = [rng.choice("abcd") for _ in range(rng.randrange(2))]
        data = decontamination.normalized("qq " + "".join(text) + " rr " + "".join(rng.choice(letters) for _ in range(200)))
        index = decontamination.index_items([(1, item)])
        edits = edit_distance_within(index.texts[0], data)
        found = decontamination.find_items(data, index)
        assert [e for _, _, e in found] == ([edits] if edits <= index.edits[0] else [])


def test_leaks_in_several_blocks_keep_all_columns(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    items = [(i, prose("de", 20, i)) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "kept", "too") for i, t in items], "doc_id long, text string, found string, more_leaks string")
    out = decontamination.mark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(out.columns) == sorted([*docs.columns, "leaks"])
    assert all([x["item_id"] for x in r["leaks"]] == [r["doc_id"]] and (r["found"], r["more_leaks"]) == ("kept", "too") for r in out.collect())


def test_shortest_items_are_whole_lines(spark):
    texts = ["Intro line\n  What  is 7?\nmore", "what is 7?", "they ask what is 7? often", "What is\n7?", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is 7?"), (2, " ")], "item_id long, text string")
    found = {r["doc_id"]: [tuple(x) for x in r["leaks"]] for r in decontamination.mark_leaks(docs, benchmark).collect()}
    assert found == {0: [(1, 11, 0)], 1: [(1, 0, 0)], 2: [], 3: [(1, 0, 0)], 4: [], 5: []}


def test_parts_of_long_items_are_leaks():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(6)) for _ in range(34)]
    item = " ".join(words)      # 237 bytes
    index = decontamination.index_items([(4, item), (5, prose("de", 60, 1))])
    replaced = " ".join("xyzxyz" if i in (8, 17, 26) else w for i, w in enumerate(words))
    texts = {"first half": item[:118], "second half": item[118:], "replaced words": replaced, "short part": item[60:130], "one run": (item[60:73] + "-") * 40,
             "many words": " ".join("xyzxyz" if i % 5 == 0 else w for i, w in enumerate(words))}
    found = {name: [(i, edits) for i, _, edits in decontamination.find_items(f"so {prose('fr', 30, 2)} {t} end".encode(), index)]
             for name, t in texts.items()}
    assert found == {"first half": [(4, 0)], "second half": [(4, 0)], "replaced words": [(4, 6)], "short part": [], "one run": [],
                     "many words": []}


def test_stretches_agree_with_all_cells():
    rng = random.Random(6)
    for _ in range(5):
        item = bytes(rng.choice(b"abcdefgh") for _ in range(130))
        text = bytearray(item[10:125])
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = bytes(rng.choice(b"abcd") for _ in range(rng.randrange(2)))
        got = decontamination.stretch_edits(item, 0, 30, bytes(text), -24, 28)
        want = [edit_distance_within(item[s:s + decontamination.STRETCH], bytes(text)) for s in range(31)]
        assert [min(x, 7) for x in got] == [min(x, 7) for x in want]


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Edits between the item and the nearest stretch of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_alignment_agrees_with_all_cells():
    rng = random.Random(5)
    for _ in range(60):
        item = bytes(rng.choice(b"abcd") for _ in range(40))
        text = bytearray(item)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = bytes(rng.choice(b"abcd") for _ in range(rng.randrange(2)))
        region = bytes(rng.choice(b"xyz") for _ in range(rng.randrange(4))) + bytes(text) + b"xyz"
        expected = edit_distance_within(item, region)
        assert decontamination.best_alignment(item, region, 4)[0] == min(expected, 5)


def test_phrases_are_counted_where_they_stand(spark):
    texts = ["Released under the MIT License. Apache-License: version 2! under the mit license", None, "", "CC BY-NC 4.0",
             "under the mit", "cc by nc " * 200, "This work is licensed under the GNU General Public License, version 3.",
             "licensed under the (very) GNU General Public License, version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    out = {r["doc_id"]: r for r in licenses.label_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r = out[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert out[6]["labels"] == out[7]["labels"] == "gpl-3"
    assert licenses.label_documents(docs).count() == len(texts) + 1


def test_quality_is_learned_from_positives_and_unlabelled_text(spark):
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = prose("en", int(rng.integers(30, 80)), i)
        rows.append((i, (text.upper() if i % 8 else "buy now " * 30) if bad else text))
        if i % 2 and not bad or i % 40 == 0:
            labels.append((i, int(not bad)))
    rows += [(900, None), (901, ""), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), prior=0.75)
    out = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    right = [(out[i] >= quality.GOOD) == (i % 4 != 0) for i in range(600)]
    assert np.mean(right) > 0.95
    assert out[900] == out[901] == 0
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_quality_is_that_of_each_text_alone():
    text = prose("en", 40, 1)
    alone = quality.style(pa.array([text]))[0]
    among = quality.style(pa.array([text, "\n" * 500 + "other", text, " " * 5000, None, text + " " * 90, text]))
    assert all((among[i] == alone).all() for i in (0, 2, 5, 6))


def test_quality_without_positives_is_undecided(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_quality(docs, none)).select(F.max("score")).first()[0] == 0.5
